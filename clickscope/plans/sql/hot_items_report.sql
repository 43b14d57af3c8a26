-- A text report per window with the top three items of hot_items.
WITH pv AS (
    SELECT item_id, epoch_us(ts) // 300000000 AS pane
    FROM user_behavior
    WHERE trim(behavior, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = 'pv'
), counts AS (
    SELECT pane - i AS w, item_id, count(*) AS views
    FROM pv, range(0, 12) AS r(i)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY w ORDER BY views DESC, item_id) AS rank
    FROM counts
)
SELECT to_timestamp(w * 300 + 3600) AS window_end,
       'time: ' || strftime(make_timestamp((w * 300 + 3600) * 1000000 - 1000), '%Y-%m-%d %H:%M:%S.%g') || chr(10)
       || string_agg('No' || rank || ': item=' || item_id || ' views=' || views, chr(10) ORDER BY rank)
       || chr(10) || repeat('=', 36) AS report
FROM ranked WHERE rank <= 3
GROUP BY w
