-- Groups, origins, rows and shared groups per airline.
WITH m AS (SELECT FlightDate, Origin, Airline, count(*) AS n FROM flight_records WHERE Airline IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT *, count(*) OVER (PARTITION BY FlightDate, Origin) AS members FROM m)
SELECT Airline, CAST(count(*) AS BIGINT) AS groups, CAST(count(DISTINCT Origin) AS BIGINT) AS origins,
       CAST(sum(n) AS BIGINT) AS flights, CAST(count(*) FILTER (WHERE members > 1) AS BIGINT) AS shared_groups
FROM s GROUP BY 1
