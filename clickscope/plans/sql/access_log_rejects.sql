-- Rejected access-log lines (the complement of the accepted ones): split on single spaces, fields stripped,
-- time as dd/MM/yyyy:HH:mm:ss or dd/MM/yy:HH:mm:ss (20yy) in UTC.
WITH f AS (
    SELECT line_id, string_split(line, ' ') AS p FROM access_lines
), d AS (
    SELECT line_id, len(p) AS n,
           trim(p[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS ip,
           trim(p[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS user_id,
           trim(p[4], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t,
           trim(p[6], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS method,
           trim(p[7], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS url
    FROM f
), t AS (
    SELECT *, CASE
        WHEN regexp_full_match(t, '\d{2}/\d{2}/\d{4}:\d{2}:\d{2}:\d{2}') THEN try_strptime(t, '%d/%m/%Y:%H:%M:%S')
        WHEN regexp_full_match(t, '\d{2}/\d{2}/\d{2}:\d{2}:\d{2}:\d{2}') THEN try_strptime(substr(t, 1, 6) || '20' || substr(t, 7), '%d/%m/%Y:%H:%M:%S')
    END AS wall
    FROM d
)
SELECT a.line_id, a.line
FROM access_lines a LEFT JOIN t ON a.line_id = t.line_id
    AND t.n >= 7 AND t.wall IS NOT NULL AND length(t.ip) > 0 AND length(t.method) > 0 AND length(t.url) > 0
WHERE t.line_id IS NULL
