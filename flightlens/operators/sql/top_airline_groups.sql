-- Every set of three or more airlines within a (date, origin) group, counted and ranked per size.
WITH RECURSIVE members AS (
  SELECT DISTINCT FlightDate, Origin, lower(nfc_normalize(regexp_replace(Airline, '^\s+|\s+$', '', 'g'))) AS a FROM flight_records WHERE regexp_replace(Airline, '^\s+|\s+$', '', 'g') <> ''),
sets AS (
  SELECT FlightDate, Origin, [a] AS airlines FROM members
  UNION ALL
  SELECT s.FlightDate, s.Origin, list_append(s.airlines, m.a)
  FROM sets s JOIN members m ON m.FlightDate IS NOT DISTINCT FROM s.FlightDate AND m.Origin IS NOT DISTINCT FROM s.Origin AND m.a > s.airlines[-1]),
counts AS (SELECT airlines, count(*) AS common_origin FROM sets WHERE len(airlines) >= 3 GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY len(airlines) ORDER BY common_origin DESC, airlines) AS r FROM counts)
SELECT CAST(len(airlines) AS INTEGER) AS size, CAST(r AS INTEGER) AS rank, airlines, common_origin FROM ranked WHERE r <= 10
