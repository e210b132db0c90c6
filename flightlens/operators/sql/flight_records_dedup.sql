-- Distinct flight rows with the number of copies of each.
SELECT FlightDate, Airline, Origin, Dest, OriginCityName, DestCityName, Cancelled, Diverted, CRSDepTime, DepTime,
       DepDelay, ArrTime, ArrDelay, AirTime, Distance, Flight_Number, Tail_Number, ingested_at,
       CAST(count(*) AS BIGINT) AS copies
FROM flight_records
GROUP BY ALL
