-- Published summary answers against those from the flights loaded when each report was written.
WITH files AS (
  SELECT generation, path, updated_at, try(CAST(content AS JSON)) AS j FROM report_files
  WHERE regexp_matches(path, '(^|/)problem2/part-[^/]*$') AND content <> ''),
reports AS (
  SELECT generation, path, updated_at, [json_extract_string(j, '$[' || i || '].q' || (i + 1)) FOR i IN range(0, 5)] AS s
  FROM files
  WHERE coalesce(json_type(j) = 'ARRAY' AND json_array_length(j) = 5
    AND list_bool_and([
      json_type(j, '$[' || i || ']') = 'OBJECT'
      AND json_keys(j, '$[' || i || ']') = ['q' || (i + 1)]
      AND json_type(j, '$[' || i || '].q' || (i + 1)) = 'VARCHAR'
      FOR i IN range(0, 5)]), false)),
moments AS (SELECT DISTINCT updated_at AS t FROM reports),
f AS (
  SELECT *,
    coalesce(lower(regexp_replace(Cancelled, '^\s+|\s+$', '', 'g')) = 'true' OR TRY_CAST(regexp_replace(Cancelled, '^\s+|\s+$', '', 'g') AS DOUBLE) = 1, false) AS c,
    coalesce(lower(regexp_replace(Diverted, '^\s+|\s+$', '', 'g')) = 'true' OR TRY_CAST(regexp_replace(Diverted, '^\s+|\s+$', '', 'g') AS DOUBLE) = 1, false) AS d,
    coalesce(OriginCityName = 'Los Angeles, CA' AND DestCityName = 'New York, NY', false) AS route,
    date_trunc('month', FlightDate) AS month
  FROM flight_records),
won AS (
  SELECT t, month, Airline, row_number() OVER (PARTITION BY t, month ORDER BY count(*) DESC, Airline ASC NULLS LAST) AS r
  FROM moments JOIN f ON ingested_at <= t
  WHERE c AND month IN (DATE '2021-01-01', DATE '2021-11-01') GROUP BY t, month, Airline),
diverted AS (SELECT t, count(*) AS n FROM moments JOIN f ON ingested_at <= t WHERE d AND month = DATE '2021-11-01' GROUP BY 1),
air AS (SELECT t, avg(AirTime) AS a FROM moments JOIN f ON ingested_at <= t WHERE route AND AirTime IS NOT NULL GROUP BY 1),
missing AS (SELECT t, count(DISTINCT FlightDate) AS n FROM moments JOIN f ON ingested_at <= t WHERE DepTime IS NULL GROUP BY 1),
answers AS (
  SELECT moments.t,
    CASE WHEN jan.t IS NULL THEN '' ELSE jan.Airline END AS jan_airline, coalesce(diverted.n, 0) AS diverted_count,
    coalesce(air.a, 0.0) AS avg_airtime, coalesce(missing.n, 0) AS missing_dates,
    CASE WHEN nov.t IS NULL THEN '' ELSE nov.Airline END AS nov_airline
  FROM moments
  LEFT JOIN won jan ON jan.t = moments.t AND jan.r = 1 AND jan.month = DATE '2021-01-01'
  LEFT JOIN won nov ON nov.t = moments.t AND nov.r = 1 AND nov.month = DATE '2021-11-01'
  LEFT JOIN diverted ON diverted.t = moments.t LEFT JOIN air ON air.t = moments.t LEFT JOIN missing ON missing.t = moments.t)
SELECT generation, path, jan_airline, diverted_count, avg_airtime, missing_dates, nov_airline,
  list_filter([
    CASE WHEN s[1] <> coalesce(jan_airline, 'None') || ' had the most canceled flights in January 2021.' THEN 'q1' END,
    CASE WHEN s[2] <> diverted_count || ' flights were diverted between the period of 1st-30th November 2021.' THEN 'q2' END,
    CASE WHEN NOT coalesce(
      suffix(s[3], ' is the average airtime for flights that were flying from Los Angeles to New York.')
      AND abs(TRY_CAST(left(s[3], length(s[3]) - 82) AS DOUBLE) - avg_airtime) <= 1e-9 * abs(avg_airtime), false) THEN 'q3' END,
    CASE WHEN s[4] <> missing_dates || ' unique dates where departure time (DepTime) was not recorded.' THEN 'q4' END,
    CASE WHEN s[5] <> coalesce(nov_airline, 'None') || ' had the most canceled flights in November 2021.' THEN 'q5' END
  ], lambda q: q IS NOT NULL) AS wrong_answers
FROM reports JOIN answers ON t = updated_at
