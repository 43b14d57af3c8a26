-- The three most viewed categories per 1-hour window sliding every 5 minutes.
WITH pv AS (
    SELECT category_id, epoch_us(ts) // 300000000 AS pane
    FROM user_behavior
    WHERE trim(behavior, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = 'pv'
      AND category_id IS NOT NULL
), counts AS (
    SELECT pane - i AS w, category_id, count(*) AS views
    FROM pv, range(0, 12) AS r(i)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY w ORDER BY views DESC, category_id) AS rank
    FROM counts
)
SELECT to_timestamp(w * 300) AS window_start, to_timestamp(w * 300 + 3600) AS window_end,
       rank::INTEGER AS rank, category_id, views
FROM ranked WHERE rank <= 3
