WITH
-- The layers as the SQL definitions of the jobs see them. Message values must be valid UTF-8.
message_rows AS (
    SELECT 'airports' AS feed, decode(msg_value) AS json, * FROM airport_messages
    UNION ALL SELECT 'airspaces', decode(msg_value), * FROM airspace_messages
    UNION ALL SELECT 'obstacles', decode(msg_value), * FROM obstacle_messages
),
-- Each message once. Its objects are null if it is corrupt.
messages AS (
    SELECT
        *,
        try(json(json)) AS parsed,
        CASE
            WHEN json_type(parsed) = 'OBJECT' THEN [parsed]
            WHEN json_type(parsed) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(parsed, '$[*]'))
                THEN json_extract(parsed, '$[*]')
        END AS objects,
        json_type(parsed, '$.items') = 'ARRAY' AND (parsed ->> '$.name') IS NULL AS is_envelope
    FROM (SELECT DISTINCT * FROM message_rows)
),
-- Records and stored documents, both as JSON objects in the form of the feeds.
objects AS (
    SELECT
        feed, msg_partition, msg_offset, msg_time, json,
        generate_subscripts(objects, 1)::INTEGER - 1 AS record_no,
        unnest(objects) AS record
    FROM messages
    UNION ALL BY NAME SELECT 'airports' AS feed, doc_id, to_json(d) AS record FROM airport_docs d
    UNION ALL BY NAME SELECT 'obstacles' AS feed, doc_id, to_json(d) AS record FROM obstacle_docs d
    UNION ALL BY NAME
    SELECT 'airspaces' AS feed, doc_id, to_json(struct_pack(
        name, country, type, geometry,
        lowerLimit_value := lowerlimit_value, lowerLimit_unit := lowerlimit_unit,
        upperLimit_value := upperlimit_value, upperLimit_unit := upperlimit_unit
    )) AS record
    FROM airspace_docs
),
texts AS (
    SELECT
        *,
        record ->> '$.name' AS name,
        record ->> '$.country' AS country,
        record ->> '$.type' AS type,
        try(json(record ->> '$.geometry')) AS geometry,
        regexp_extract(
            (geometry -> '$.coordinates')::VARCHAR, '^\[+([-+.eE0-9]+),([-+.eE0-9]+)', ['x', 'y']
        ) AS vertex
    FROM objects
),
converted AS (
    SELECT
        *,
        list_transform(
            CASE feed
                WHEN 'airports' THEN record ->> ['$.lat', '$.lon']
                WHEN 'obstacles' THEN record ->> ['$.latitude', '$.longitude']
                ELSE [vertex.y, vertex.x]
                    || (record ->> ['$.lowerLimit_value', '$.upperLimit_value'])
            END,
            lambda text: CASE
                WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE)
            END
        ) AS numbers,
        list_transform(
            [try(json(record ->> '$.elevation')), try(json(record ->> '$.height'))],
            lambda m: {
                value: if(json_type(m, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
                    try_cast(m ->> '$.value' AS DOUBLE), NULL),
                unit: if(json_type(m, '$.unit') LIKE '%BIGINT',
                    try_cast(m ->> '$.unit' AS INTEGER), NULL),
                datum: if(json_type(m, '$.referenceDatum') LIKE '%BIGINT',
                    try_cast(m ->> '$.referenceDatum' AS INTEGER), NULL)
            }
        ) AS measures,
        MAP {0: 1::DOUBLE, 1: 0.3048::DOUBLE, 6: 30.48::DOUBLE} AS metres_per
    FROM texts
),
-- An airspace's position is the first vertex of its geometry.
features AS (
    SELECT
        *,
        (msg_time, msg_offset, msg_partition, record_no) AS place_in_order,
        numbers[1] AS lat,
        numbers[2] AS lon,
        numbers[3] AS lower_limit,
        numbers[4] AS upper_limit,
        measures[1] AS elevation,
        measures[2] AS height,
        coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) AS is_located,
        round(measures[1].value * metres_per[measures[1].unit], 4) AS elevation_m,
        round(measures[2].value * metres_per[measures[2].unit], 4) AS height_m,
        round(lower_limit * metres_per[try_cast(record ->> '$.lowerLimit_unit' AS INTEGER)], 4)
            AS lower_m,
        round(upper_limit * metres_per[try_cast(record ->> '$.upperLimit_unit' AS INTEGER)], 4)
            AS upper_m
    FROM converted
),
documents AS (SELECT * FROM features WHERE doc_id IS NOT NULL),
records AS (SELECT * FROM features WHERE doc_id IS NULL),
named_records AS (SELECT * FROM records WHERE name IS NOT NULL),
current_records AS (
    SELECT * FROM named_records
    QUALIFY row_number() OVER (PARTITION BY feed, name ORDER BY place_in_order DESC) = 1
),
places AS (
    SELECT feed, doc_id, name, country, type, lat, lon, elevation_m, height_m
    FROM (SELECT * FROM current_records UNION ALL SELECT * FROM documents)
    WHERE is_located
),
-- Every current airport with every current feature, and every stored one with every stored one.
distances AS (
    SELECT airport, other, 2 * 6371 * asin(least(1, sqrt(
        sin(radians(other.lat - airport.lat) / 2) ^ 2
        + cos(radians(airport.lat)) * cos(radians(other.lat))
            * sin(radians(other.lon - airport.lon) / 2) ^ 2
    ))) AS distance_km
    FROM places airport JOIN places other ON (airport.doc_id IS NULL) = (other.doc_id IS NULL)
    WHERE airport.feed = 'airports'
),
stored_distances AS (SELECT * FROM distances WHERE airport.doc_id IS NOT NULL),
gold AS (
    SELECT
        'airport_' || other.feed AS dataset,
        airport.name AS airport_name,
        airport.country AS country,
        other.name AS other_name,
        other.type AS other_type,
        distance_km
    FROM distances
    WHERE airport.doc_id IS NULL
        AND distance_km < CASE other.feed WHEN 'airspaces' THEN 30 WHEN 'obstacles' THEN 5 END
)
