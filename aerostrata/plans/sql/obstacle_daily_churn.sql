SELECT
    (msg_time AT TIME ZONE 'UTC')::DATE AS day,
    count(*) FILTER (previous IS NULL) AS new_records,
    count(previous) FILTER (state IS DISTINCT FROM previous) AS changed_records,
    count(previous) FILTER (state IS NOT DISTINCT FROM previous) AS resent_records,
    count(DISTINCT name) FILTER (previous IS NOT NULL AND state IS DISTINCT FROM previous)
        AS changed_names
FROM (
    SELECT name, msg_time, (type, lat, lon, elevation_m, height_m) AS state,
        lag(state) OVER (PARTITION BY name ORDER BY place_in_order) AS previous
    FROM named_records
    WHERE feed = 'obstacles'
)
GROUP BY day
