-- Page views, distinct visitors and distinct bitmap offsets per 1-hour tumbling window.
WITH pv AS (
    SELECT epoch_us(ts) // 3600000000 AS h, user_id FROM user_behavior
    WHERE trim(behavior, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = 'pv'
)
SELECT to_timestamp(h * 3600) AS window_start, to_timestamp(h * 3600 + 3600) AS window_end,
       count(*) AS views, count(DISTINCT user_id) AS visitors,
       count(DISTINCT list_reduce(list_transform(string_split(repeat(user_id::VARCHAR, length(user_id::VARCHAR)), ''), lambda c: ascii(c)::BIGINT),
                                  lambda acc, c: (acc * 61 + c) % 536870912, 0::BIGINT)) AS bloom_visitors
FROM pv
GROUP BY h
