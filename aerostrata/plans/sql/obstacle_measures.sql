SELECT
    doc_id, height.value AS height_value, height.unit AS height_unit, height.datum AS height_datum,
    elevation_m, height_m, elevation_m + height_m AS top_m
FROM documents
WHERE feed = 'obstacles'
