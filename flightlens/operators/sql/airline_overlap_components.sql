-- Airlines grouped by chains of pairs sharing at least 100 (date, origin) groups.
WITH RECURSIVE d AS (SELECT DISTINCT FlightDate, Origin, Airline FROM flight_records WHERE Airline IS NOT NULL),
p AS (
  SELECT a.Airline AS x, b.Airline AS y, count(*) AS n
  FROM d a JOIN d b
    ON a.FlightDate IS NOT DISTINCT FROM b.FlightDate AND a.Origin IS NOT DISTINCT FROM b.Origin AND a.Airline < b.Airline
  GROUP BY 1, 2 HAVING count(*) >= 100),
u AS (SELECT x AS a, y AS b FROM p UNION SELECT y, x FROM p),
nodes AS (SELECT DISTINCT Airline AS node FROM d),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, u.b FROM reach r JOIN u ON u.a = r.other),
comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node AS airline, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS component_size FROM comp
