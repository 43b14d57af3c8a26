-- Feed lines of every layout that their layout's decoding rejects.
WITH accepted AS (
    SELECT msg_offset FROM (
        SELECT msg_offset, len(p) AS n,
               trim(p[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f1,
               trim(p[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f2,
               trim(p[3], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f3,
               trim(p[4], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f4,
               trim(p[5], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f5
        FROM (SELECT msg_offset, string_split(line, ',') AS p FROM csv_lines WHERE layout = 'behavior')
    ) WHERE n >= 5 AND regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL AND regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL AND regexp_full_match(f3, '[+-]?[0-9]+') AND TRY_CAST(f3 AS INTEGER) IS NOT NULL AND regexp_full_match(f5, '[+-]?[0-9]+') AND TRY_CAST(f5 AS BIGINT) IS NOT NULL
    UNION ALL
    SELECT msg_offset FROM (
        SELECT msg_offset, len(p) AS n,
               trim(p[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f1,
               trim(p[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f2,
               trim(p[3], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f3,
               trim(p[4], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f4,
               trim(p[5], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f5
        FROM (SELECT msg_offset, string_split(line, ',') AS p FROM csv_lines WHERE layout = 'ad_click')
    ) WHERE n >= 5 AND regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL AND regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL AND regexp_full_match(f5, '[+-]?[0-9]+') AND TRY_CAST(f5 AS BIGINT) IS NOT NULL
    UNION ALL
    SELECT msg_offset FROM (
        SELECT msg_offset, len(p) AS n,
               trim(p[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f1,
               trim(p[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f2,
               trim(p[3], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f3,
               trim(p[4], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f4
        FROM (SELECT msg_offset, string_split(line, ',') AS p FROM csv_lines WHERE layout = 'login')
    ) WHERE n >= 4 AND regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL AND regexp_full_match(f4, '[+-]?[0-9]+') AND TRY_CAST(f4 AS BIGINT) IS NOT NULL
    UNION ALL
    SELECT msg_offset FROM (
        SELECT msg_offset, len(p) AS n,
               trim(p[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f1,
               trim(p[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f2,
               trim(p[3], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f3,
               trim(p[4], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f4
        FROM (SELECT msg_offset, string_split(line, ',') AS p FROM csv_lines WHERE layout = 'order')
    ) WHERE n >= 4 AND regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL AND regexp_full_match(f4, '[+-]?[0-9]+') AND TRY_CAST(f4 AS BIGINT) IS NOT NULL
    UNION ALL
    SELECT msg_offset FROM (
        SELECT msg_offset, len(p) AS n,
               trim(p[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f1,
               trim(p[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f2,
               trim(p[3], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f3
        FROM (SELECT msg_offset, string_split(line, ',') AS p FROM csv_lines WHERE layout = 'receipt')
    ) WHERE n >= 3 AND regexp_full_match(f3, '[+-]?[0-9]+') AND TRY_CAST(f3 AS BIGINT) IS NOT NULL
)
SELECT msg_offset, layout, line FROM csv_lines
WHERE msg_offset NOT IN (SELECT msg_offset FROM accepted)
