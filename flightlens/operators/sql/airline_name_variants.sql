-- Airline spellings equal after trimming, NFC normalisation and lower-casing.
WITH g AS (
  SELECT Airline AS raw_value, CAST(count(*) AS BIGINT) AS rows FROM flight_records WHERE Airline IS NOT NULL GROUP BY 1),
c AS (SELECT lower(nfc_normalize(regexp_replace(raw_value, '^\s+|\s+$', '', 'g'))) AS canonical, raw_value, rows FROM g),
r AS (SELECT *, count(*) OVER (PARTITION BY canonical) AS spellings,
             row_number() OVER (PARTITION BY canonical ORDER BY rows DESC, raw_value) AS rk FROM c)
SELECT canonical, raw_value, rows, rk = 1 AS is_majority FROM r WHERE spellings > 1
