-- Page views per item in each 1-hour window sliding every 5 minutes:
-- every page view is copied into the 12 windows that contain it.
WITH pv AS (
    SELECT item_id, epoch_us(ts) // 300000000 AS pane
    FROM user_behavior
    WHERE trim(behavior, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = 'pv'
)
SELECT to_timestamp((pane - i) * 300) AS window_start,
       to_timestamp((pane - i) * 300 + 3600) AS window_end,
       item_id,
       count(*) AS views
FROM pv, range(0, 12) AS r(i)
GROUP BY ALL
