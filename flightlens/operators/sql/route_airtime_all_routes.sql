-- Air time statistics per origin city and destination city.
SELECT OriginCityName, DestCityName, CAST(count(*) AS BIGINT) AS flight_count,
       avg(AirTime) AS avg_airtime, min(AirTime) AS min_airtime, max(AirTime) AS max_airtime
FROM flight_records WHERE AirTime IS NOT NULL GROUP BY 1, 2
