WITH marked AS (
    SELECT *, (type, lower_m, upper_m) IS DISTINCT FROM lag((type, lower_m, upper_m))
        OVER (PARTITION BY name ORDER BY place_in_order) AS is_start
    FROM named_records
    WHERE feed = 'airspaces'
), numbered AS (
    SELECT *, count_if(is_start) OVER (PARTITION BY name ORDER BY place_in_order) AS starts
    FROM marked
)
SELECT
    name, starts::INTEGER AS version_no, type, lower_m, upper_m,
    min(msg_time) AS valid_from,
    lead(min(msg_time)) OVER (PARTITION BY name ORDER BY starts) AS valid_to,
    count(*) AS records
FROM numbered
GROUP BY name, starts, type, lower_m, upper_m
