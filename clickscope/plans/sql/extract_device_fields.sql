-- host, device {tid, os, sdk} and device.tid of every device message; all null
-- when the value is not one complete JSON object.
WITH m AS (
    SELECT msg_offset, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS v
    FROM device_messages
)
SELECT msg_offset,
       json_extract_string(v, '$.host') AS host,
       CASE WHEN json_type(v, '$.device') = 'OBJECT'
            THEN {'tid': json_extract_string(v, '$.device.tid'), 'os': json_extract_string(v, '$.device.os'),
                  'sdk': json_extract_string(v, '$.device.sdk')} END AS device,
       json_extract_string(v, '$.device.tid') AS tid
FROM m
