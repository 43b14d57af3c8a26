-- Accepted 'login' feed lines: comma-split, stripped fields, plain base-10
-- integers and whole epoch seconds.
WITH d AS (
    SELECT msg_offset, len(p) AS n,
           trim(p[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f1,
           trim(p[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f2,
           trim(p[3], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f3,
           trim(p[4], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f4
    FROM (SELECT msg_offset, string_split(line, ',') AS p FROM csv_lines WHERE layout = 'login')
)
SELECT msg_offset, TRY_CAST(f1 AS BIGINT) AS user_id, f2 AS ip, f3 AS event_type, to_timestamp(TRY_CAST(f4 AS BIGINT)) AS ts
FROM d
WHERE n >= 4 AND regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL AND regexp_full_match(f4, '[+-]?[0-9]+') AND TRY_CAST(f4 AS BIGINT) IS NOT NULL
