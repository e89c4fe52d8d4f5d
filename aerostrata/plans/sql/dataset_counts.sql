WITH stored AS (
    SELECT feed || '_raw' AS dataset FROM (SELECT DISTINCT feed, json FROM message_rows)
    UNION ALL SELECT feed || '_processed' FROM current_records
    UNION ALL SELECT dataset FROM gold
)
SELECT dataset, count(stored.dataset) AS row_count
FROM unnest([
    'airports_raw', 'airspaces_raw', 'obstacles_raw',
    'airports_processed', 'airspaces_processed', 'obstacles_processed',
    'airport_airspaces', 'airport_obstacles'
]) AS names(dataset)
LEFT JOIN stored USING (dataset)
GROUP BY dataset
