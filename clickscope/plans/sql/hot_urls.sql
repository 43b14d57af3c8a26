-- The five most requested URLs per 10-minute window sliding every 5 seconds.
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

), panes AS (
    SELECT url, epoch_us(ts) // 5000000 AS pane FROM requests
), counts AS (
    SELECT pane - i AS w, url, count(*) AS views FROM panes, range(0, 120) AS r(i) GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY w ORDER BY views DESC, url) AS rank FROM counts
)
SELECT to_timestamp(w * 5) AS window_start, to_timestamp(w * 5 + 600) AS window_end,
       rank::INTEGER AS rank, url, views
FROM ranked WHERE rank <= 5
