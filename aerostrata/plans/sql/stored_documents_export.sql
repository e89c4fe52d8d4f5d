SELECT name, country, type, lat, lon, elevation
FROM airport_docs
