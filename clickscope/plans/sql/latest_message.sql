-- The device message with the greatest offset.
SELECT msg_offset, value FROM device_messages ORDER BY msg_offset DESC LIMIT 1
