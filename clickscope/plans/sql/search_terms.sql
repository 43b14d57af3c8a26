-- Shop searches and distinct clients per UTC day and search term.
WITH requests AS (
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
SELECT line_id, ip, user_id, (wall::VARCHAR || '+00')::TIMESTAMPTZ AS ts, method, url
FROM t
WHERE n >= 7 AND wall IS NOT NULL AND length(ip) > 0 AND length(method) > 0 AND length(url) > 0
), queries AS (
    SELECT ts, ip, regexp_extract(regexp_extract(url, '^/search\?([^#]*)', 1), '(?:^|&)q(?:=([^&]*))?(?:&|$)', 1) AS q
    FROM requests WHERE starts_with(url, '/search?')
), terms AS (
    SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, ip,
           lower(trim(CASE WHEN regexp_matches(q, '%([^0-9A-Fa-f]|.[^0-9A-Fa-f]|.?$)') THEN q
                           ELSE coalesce(TRY(url_decode(replace(q, '+', ' '))), q) END)) AS term
    FROM queries
)
SELECT day, term, count(*) AS searches, count(DISTINCT ip) AS clients FROM terms WHERE term != '' GROUP BY ALL
