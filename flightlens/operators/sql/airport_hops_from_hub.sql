-- Fewest flown legs from ATL to each airport, with the lowest-coded previous airport.
WITH RECURSIVE e AS (
  SELECT DISTINCT Origin AS a, Dest AS b FROM flight_records
  WHERE Origin IS NOT NULL AND Dest IS NOT NULL
    AND NOT coalesce(lower(regexp_replace(Cancelled, '^\s+|\s+$', '', 'g')) = 'true'
         OR TRY_CAST(regexp_replace(Cancelled, '^\s+|\s+$', '', 'g') AS DOUBLE) = 1, false)),
walk(airport, hops) AS (
  SELECT 'ATL', 0
  UNION
  SELECT e.b, w.hops + 1 FROM walk w JOIN e ON e.a = w.airport
  WHERE w.hops < (SELECT count(*) FROM (SELECT a FROM e UNION SELECT b FROM e))),
best AS (SELECT airport, min(hops) AS hops FROM walk GROUP BY 1)
SELECT b.airport, CAST(b.hops AS INTEGER) AS hops,
  (SELECT min(p.airport) FROM best p JOIN e ON e.a = p.airport AND e.b = b.airport WHERE p.hops = b.hops - 1) AS via
FROM best b
