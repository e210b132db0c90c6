-- Airport codes with more than one city text, counted over both roles.
WITH v AS (
  SELECT Origin AS code, OriginCityName AS city FROM flight_records
  UNION ALL SELECT Dest, DestCityName FROM flight_records),
g AS (SELECT code, city, CAST(count(*) AS BIGINT) AS rows FROM v GROUP BY 1, 2)
SELECT code, city, rows FROM g
WHERE code IN (SELECT code FROM g GROUP BY code HAVING count(*) > 1)
