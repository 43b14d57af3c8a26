-- Accepted 'receipt' feed lines: comma-split, stripped fields, plain base-10
-- integers and whole epoch seconds.
WITH d AS (
    SELECT msg_offset, len(p) AS n,
           trim(p[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f1,
           trim(p[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f2,
           trim(p[3], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f3
    FROM (SELECT msg_offset, string_split(line, ',') AS p FROM csv_lines WHERE layout = 'receipt')
)
SELECT msg_offset, f1 AS tx_id, f2 AS pay_channel, to_timestamp(TRY_CAST(f3 AS BIGINT)) AS ts
FROM d
WHERE n >= 3 AND regexp_full_match(f3, '[+-]?[0-9]+') AND TRY_CAST(f3 AS BIGINT) IS NOT NULL
