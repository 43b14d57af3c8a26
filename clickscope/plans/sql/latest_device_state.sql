-- The most recent message per device tid, with host, os and sdk.
WITH m AS (
    SELECT msg_offset, value, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS v
    FROM device_messages
), f AS (
    SELECT json_extract_string(v, '$.device.tid') AS tid, msg_offset,
           json_extract_string(v, '$.host') AS host, json_extract_string(v, '$.device.os') AS os,
           json_extract_string(v, '$.device.sdk') AS sdk, value
    FROM m
)
SELECT tid, msg_offset, host, os, sdk, value FROM f
WHERE tid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tid ORDER BY msg_offset DESC) = 1
