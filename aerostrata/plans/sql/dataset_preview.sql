SELECT
    dataset,
    row_number() OVER (PARTITION BY dataset ORDER BY name, other_name)::INTEGER AS row_no,
    name,
    other_name
FROM (
    SELECT dataset, airport_name AS name, other_name FROM gold
    UNION ALL SELECT feed || '_processed', name, NULL FROM current_records
)
QUALIFY row_no <= 5
