-- Each late departure followed back from feeder to feeder.
WITH RECURSIVE legs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY Tail_Number, FlightDate, CRSDepTime ORDER BY ingested_at DESC, message_id DESC) AS latest
    FROM aircraft_movements)
  WHERE latest = 1 AND NOT coalesce(lower(regexp_replace(Cancelled, '^\s+|\s+$', '', 'g')) = 'true' OR TRY_CAST(regexp_replace(Cancelled, '^\s+|\s+$', '', 'g') AS DOUBLE) = 1, false)),
late AS (
  SELECT Tail_Number, FlightDate, CRSDepTime, Origin, Dest, row_number() OVER (PARTITION BY Tail_Number, FlightDate ORDER BY CRSDepTime) AS place,
    coalesce(DepDelay >= 15 AND NOT isnan(DepDelay), false) AS late_dep, coalesce(ArrDelay >= 15 AND NOT isnan(ArrDelay), false) AS late_arr
  FROM legs),
fed AS (
  SELECT l.*, p.CRSDepTime AS feeder_time, p.Origin AS feeder_origin, p.late_dep AS feeder_late
  FROM late l LEFT JOIN late p
    ON p.Tail_Number = l.Tail_Number AND p.FlightDate = l.FlightDate AND p.place = l.place - 1 AND p.late_arr AND p.Dest = l.Origin
  WHERE l.late_dep),
roots AS (
  SELECT Tail_Number, FlightDate, CRSDepTime, place,
    coalesce(feeder_time, CRSDepTime) AS root_dep_time, CASE WHEN feeder_time IS NULL THEN Origin ELSE feeder_origin END AS root_origin,
    CASE WHEN feeder_time IS NULL THEN 'departure' ELSE 'flight' END AS cause, CASE WHEN feeder_time IS NULL THEN 0 ELSE 1 END AS legs_back
  FROM fed WHERE feeder_time IS NULL OR NOT feeder_late
  UNION ALL
  SELECT f.Tail_Number, f.FlightDate, f.CRSDepTime, f.place, r.root_dep_time, r.root_origin, r.cause, r.legs_back + 1
  FROM fed f JOIN roots r ON r.Tail_Number = f.Tail_Number AND r.FlightDate = f.FlightDate AND r.place = f.place - 1
  WHERE f.feeder_late)
SELECT Tail_Number, FlightDate, CRSDepTime, root_dep_time, root_origin, cause, CAST(legs_back AS INTEGER) AS legs_back FROM roots
