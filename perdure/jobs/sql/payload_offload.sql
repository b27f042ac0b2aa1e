SELECT execution_id, seq, strlen(payload) AS payload_bytes, if(payload_bytes < 262144, 'INLINE', 'SIDE') AS placement,
       sha256(payload) AS restored_sha256
FROM updates WHERE payload IS NOT NULL
