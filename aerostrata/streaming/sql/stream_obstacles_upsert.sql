SELECT
    name, type, lat AS latitude, lon AS longitude,
    height.value AS height_value, height.unit AS height_unit, msg_time
FROM current_records
WHERE feed = 'obstacles'
