WITH branches AS (
    SELECT fanout_id, if(count(units) = count(item_id), coalesce(sum(units), 0)::BIGINT, NULL) AS units,
           if(count(unit_cents) = count(item_id), avg(unit_cents), NULL) AS mean_cents,
           list_sort(list_distinct(list(sku))) AS articles
    FROM fanouts LEFT JOIN items USING (fanout_id) WHERE kind = 'PARALLEL' GROUP BY ALL
)
SELECT fanout_id, units, mean_cents, (units IS NULL)::INT + (mean_cents IS NULL)::INT AS failed,
       (failed = 2)::INT AS skipped, 3 - failed - skipped AS succeeded, if(failed = 2, NULL, articles) AS skus,
       [if(units IS NULL, 'FAILED', 'SUCCEEDED'), if(mean_cents IS NULL, 'FAILED', 'SUCCEEDED'),
        if(failed = 2, 'SKIPPED', 'SUCCEEDED')] AS statuses,
       if(failed = 2, 'FAILURE_TOLERANCE_EXCEEDED', 'ALL_COMPLETED') AS reason
FROM branches
