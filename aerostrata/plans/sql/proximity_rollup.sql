SELECT
    dataset,
    ['country_type', 'country', 'type', 'all'][grouping(country, other_type) + 1] AS level,
    country,
    other_type,
    count(*) AS pairs,
    count(DISTINCT airport_name) AS airports,
    min(distance_km) AS min_km,
    avg(distance_km) AS mean_km
FROM gold
GROUP BY dataset, CUBE (country, other_type)
