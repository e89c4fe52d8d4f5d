SELECT
    name, type, lat AS latitude, lon AS longitude,
    elevation.value AS elevation_value,
    elevation.unit AS elevation_unit,
    elevation.datum AS elevation_datum,
    height.value AS height_value,
    height.unit AS height_unit,
    height.datum AS height_datum
FROM current_records
WHERE feed = 'obstacles'
