-- Arrival delay of each leg against the departure delay of the aircraft's next one.
WITH legs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY Tail_Number, FlightDate, CRSDepTime ORDER BY ingested_at DESC, message_id DESC) AS latest
    FROM aircraft_movements)
  WHERE latest = 1 AND NOT coalesce(lower(regexp_replace(Cancelled, '^\s+|\s+$', '', 'g')) = 'true' OR TRY_CAST(regexp_replace(Cancelled, '^\s+|\s+$', '', 'g') AS DOUBLE) = 1, false)),
pairs AS (
  SELECT lower(nfc_normalize(regexp_replace(Airline, '^\s+|\s+$', '', 'g'))) AS airline, ArrDelay AS x, lead(DepDelay) OVER day AS y, lead(Origin) OVER day = Dest AS connected
  FROM legs WINDOW day AS (PARTITION BY Tail_Number, FlightDate ORDER BY CRSDepTime))
SELECT airline, count(*) AS leg_pairs, avg(x) AS avg_arr_delay, avg(y) AS avg_next_dep_delay,
  count(*) FILTER (x >= 15) AS late_arrivals,
  CASE WHEN count(*) FILTER (x >= 15) > 0 THEN count(*) FILTER (x >= 15 AND y >= 15) / count(*) FILTER (x >= 15) END AS passed_on_share,
  CASE WHEN var_pop(x) > 0 THEN covar_pop(y, x) / var_pop(x) END AS carry_slope
FROM pairs WHERE connected AND x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)
GROUP BY 1
