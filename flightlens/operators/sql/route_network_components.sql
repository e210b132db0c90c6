-- Connected parts of the undirected route network: lowest code, size and routes per part.
WITH RECURSIVE e AS (
  SELECT DISTINCT Origin AS a, Dest AS b FROM flight_records WHERE Origin IS NOT NULL AND Dest IS NOT NULL),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
nodes AS (SELECT a AS node FROM u UNION SELECT b FROM u),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, u.b FROM reach r JOIN u ON u.a = r.other),
comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node),
sizes AS (SELECT component, count(*) AS airports FROM comp GROUP BY 1),
pairs AS (SELECT DISTINCT least(a, b) AS x, greatest(a, b) AS y FROM e),
routes AS (SELECT c.component, count(*) AS routes FROM pairs p JOIN comp c ON c.node = p.x GROUP BY 1)
SELECT c.node AS airport, c.component, CAST(s.airports AS BIGINT) AS airports, CAST(coalesce(r.routes, 0) AS BIGINT) AS routes
FROM comp c JOIN sizes s USING (component) LEFT JOIN routes r USING (component)
