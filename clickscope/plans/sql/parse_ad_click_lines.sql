-- Accepted 'ad_click' feed lines: comma-split, stripped fields, plain base-10
-- integers and whole epoch seconds.
WITH d AS (
    SELECT msg_offset, len(p) AS n,
           trim(p[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f1,
           trim(p[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f2,
           trim(p[3], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f3,
           trim(p[4], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f4,
           trim(p[5], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f5
    FROM (SELECT msg_offset, string_split(line, ',') AS p FROM csv_lines WHERE layout = 'ad_click')
)
SELECT msg_offset, TRY_CAST(f1 AS BIGINT) AS user_id, TRY_CAST(f2 AS BIGINT) AS ad_id, f3 AS province, f4 AS city, to_timestamp(TRY_CAST(f5 AS BIGINT)) AS ts
FROM d
WHERE n >= 5 AND regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL AND regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL AND regexp_full_match(f5, '[+-]?[0-9]+') AND TRY_CAST(f5 AS BIGINT) IS NOT NULL
