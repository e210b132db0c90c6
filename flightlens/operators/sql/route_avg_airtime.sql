-- Mean air time from Los Angeles to New York by exact city text.
SELECT coalesce(avg(AirTime), 0.0) AS avg_airtime, CAST(count(*) AS BIGINT) AS flight_count
FROM flight_records
WHERE OriginCityName = 'Los Angeles, CA' AND DestCityName = 'New York, NY' AND AirTime IS NOT NULL
