WITH summaries AS (
    SELECT
        dataset, airport_name, count(*) AS pairs, min(distance_km) AS km,
        first(other_name ORDER BY distance_km, other_name) AS nearest
    FROM gold
    GROUP BY dataset, airport_name
)
SELECT
    name AS airport_name, country,
    coalesce(s.pairs, 0) AS airspaces, s.nearest AS nearest_airspace, s.km AS airspace_km,
    coalesce(o.pairs, 0) AS obstacles, o.nearest AS nearest_obstacle, o.km AS obstacle_km
FROM current_records
LEFT JOIN summaries s ON s.airport_name = name AND s.dataset = 'airport_airspaces'
LEFT JOIN summaries o ON o.airport_name = name AND o.dataset = 'airport_obstacles'
WHERE feed = 'airports'
