-- Page views per 1-hour tumbling window.
SELECT to_timestamp(h * 3600) AS window_start, to_timestamp(h * 3600 + 3600) AS window_end,
       count(*) AS views
FROM (SELECT epoch_us(ts) // 3600000000 AS h FROM user_behavior
      WHERE trim(behavior, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = 'pv')
GROUP BY h
