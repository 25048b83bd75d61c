-- Every recorded call with the topic that its endpoint belongs to.
SELECT *, CASE
    WHEN endpoint = 'id/stations' THEN 'stations'
    WHEN endpoint = 'data/readings' THEN 'water-levels'
    WHEN endpoint = 'id/floods' THEN 'flood-warnings'
    WHEN endpoint = 'id/floodAreas' THEN 'flood-areas'
    WHEN regexp_full_match(endpoint, 'id/stations/[^/]+/readings') THEN 'historical-readings'
END AS topic
FROM api_calls
