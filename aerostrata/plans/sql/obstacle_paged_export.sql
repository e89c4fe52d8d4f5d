SELECT
    name,
    type,
    (row_number() OVER (ORDER BY name) - 1) // 1000 + 1 AS page_no,
    ((row_number() OVER (ORDER BY name) - 1) % 1000)::INTEGER AS item_no,
    (count(*) OVER () + 999) // 1000 AS total_pages
FROM current_records
WHERE feed = 'obstacles'
