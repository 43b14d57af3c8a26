-- Marketing events per channel and behavior in each 1-hour window sliding every
-- 10 seconds; exact 'UNINSTALL' rows are left out.
WITH e AS (
    SELECT channel, behavior, epoch_us(ts) // 10000000 AS pane
    FROM marketing_events WHERE behavior <> 'UNINSTALL'
)
SELECT to_timestamp((pane - i) * 10) AS window_start, to_timestamp((pane - i) * 10 + 3600) AS window_end,
       channel, behavior, count(*) AS events
FROM e, range(0, 360) AS r(i)
GROUP BY ALL
