-- Distinct bitmap offsets of page-viewing users per 1-hour tumbling window.
-- Offset: fold the user id's decimal text, repeated once per character,
-- as h = (h * 61 + code) mod 2^29.
WITH pv AS (
    SELECT DISTINCT epoch_us(ts) // 3600000000 AS h, user_id::VARCHAR AS s FROM user_behavior
    WHERE trim(behavior, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = 'pv'
)
SELECT to_timestamp(h * 3600) AS window_start, to_timestamp(h * 3600 + 3600) AS window_end,
       count(DISTINCT list_reduce(list_transform(string_split(repeat(s, length(s)), ''), lambda c: ascii(c)::BIGINT),
                                  lambda acc, c: (acc * 61 + c) % 536870912, 0::BIGINT)) AS visitors
FROM pv
GROUP BY h
