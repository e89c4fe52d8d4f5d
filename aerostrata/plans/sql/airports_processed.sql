SELECT
    name, country, lat AS latitude, lon AS longitude,
    elevation.value AS elevation_value,
    elevation.unit AS elevation_unit,
    elevation.datum AS elevation_datum
FROM current_records
WHERE feed = 'airports'
