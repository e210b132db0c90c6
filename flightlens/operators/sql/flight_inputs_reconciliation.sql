-- Lines of the text file and rows of the flight table per departure.
WITH lines AS (SELECT string_split(value, ',') AS p FROM flight_lines),
parts AS (
  SELECT regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS d, regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS airline, regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS origin FROM lines WHERE len(p) >= 3),
dated AS (
  SELECT CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(d AS DATE)
              WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(d, '%m/%d/%Y') AS DATE) END AS flight_date,
         airline, origin, 1 AS l, 0 AS r
  FROM parts),
both_inputs AS (
  SELECT * FROM dated WHERE flight_date IS NOT NULL
  UNION ALL
  SELECT FlightDate, regexp_replace(Airline, '^\s+|\s+$', '', 'g'), regexp_replace(Origin, '^\s+|\s+$', '', 'g'), 0, 1 FROM flight_records WHERE FlightDate IS NOT NULL AND Airline IS NOT NULL)
SELECT flight_date, lower(nfc_normalize(airline)) AS airline, origin, CAST(sum(l) AS BIGINT) AS line_count, CAST(sum(r) AS BIGINT) AS record_count,
       CASE WHEN sum(r) = 0 THEN 'only_lines' WHEN sum(l) = 0 THEN 'only_records' ELSE 'both' END AS status
FROM both_inputs GROUP BY 1, 2, 3
