SELECT fanout_id, successes::INT AS success_no, item_id, completed_at, payload,
       count(*) OVER (PARTITION BY fanout_id) >= coalesce(min_successful, 1) AS quorum_met
FROM reports JOIN fanouts USING (fanout_id) WHERE ok
QUALIFY successes <= coalesce(min_successful, 1)
