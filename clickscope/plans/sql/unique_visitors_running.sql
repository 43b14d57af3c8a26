-- Running distinct bitmap offsets per 1-hour window after each distinct page-view time.
WITH pv AS (
    SELECT epoch_us(ts) // 3600000000 AS h, ts,
           list_reduce(list_transform(string_split(repeat(user_id::VARCHAR, length(user_id::VARCHAR)), ''), lambda c: ascii(c)::BIGINT),
                       lambda acc, c: (acc * 61 + c) % 536870912, 0::BIGINT) AS off
    FROM user_behavior
    WHERE trim(behavior, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = 'pv'
), firsts AS (
    SELECT h, off, min(ts) AS first_ts FROM pv GROUP BY h, off
), times AS (
    SELECT DISTINCT h, ts FROM pv
)
SELECT to_timestamp(t.h * 3600) AS window_start, to_timestamp(t.h * 3600 + 3600) AS window_end,
       t.ts, (SELECT count(*) FROM firsts f WHERE f.h = t.h AND f.first_ts <= t.ts) AS visitors
FROM times t
