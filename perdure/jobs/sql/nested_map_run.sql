SELECT item_id, fanout_id, idx, if(lots IS NULL, 'FAILED', 'SUCCEEDED') AS status,
       list_transform(lots, lambda lot: CASE WHEN regexp_full_match(lot, '[0-9]{1,6}')
                                             THEN lot::BIGINT * unit_cents END) AS amounts,
       list_count(amounts)::INT AS lots_succeeded, (len(lots) - lots_succeeded)::INT AS lots_failed
FROM items
