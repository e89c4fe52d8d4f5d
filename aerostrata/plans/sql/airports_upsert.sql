WITH versions AS (
    SELECT name, doc_id, {
        country: country, latitude: lat, longitude: lon,
        elevation_value: elevation.value, elevation_unit: elevation.unit
    } AS fields
    FROM (SELECT * FROM documents UNION ALL SELECT * FROM current_records)
    WHERE feed = 'airports' AND name IS NOT NULL
)
SELECT name, unnest(coalesce(source, target)), CASE
    WHEN target IS NULL THEN 'inserted'
    WHEN source IS NULL THEN 'kept'
    WHEN source IS DISTINCT FROM target THEN 'updated'
    ELSE 'unchanged'
END AS action
FROM (SELECT name, fields AS source FROM versions WHERE doc_id IS NULL)
FULL JOIN (SELECT name, arg_max(fields, doc_id) AS target FROM versions GROUP BY name) USING (name)
