-- What four logs hold about each user; app use counts strictly accepted messages.
WITH usage AS (
WITH m AS (
    SELECT msg_offset, value, json_valid(value) AND json_type(value) = 'OBJECT' AS is_obj
    FROM usage_messages
), ok AS (
    SELECT msg_offset, value FROM m
    WHERE is_obj
      AND list_has_all(json_keys(value), ['userId', 'day', 'data'])
      AND (json_type(value, '$.userId') IN ('NULL', 'BIGINT')
           OR (json_type(value, '$.userId') = 'UBIGINT' AND TRY_CAST(json_extract_string(value, '$.userId') AS BIGINT) IS NOT NULL))
      AND json_type(value, '$.day') IN ('NULL', 'VARCHAR')
      AND (json_type(value, '$.data') = 'NULL'
           OR (json_type(value, '$.data') = 'ARRAY'
               AND coalesce(list_bool_and(list_transform(json_extract(value, '$.data[*]'),
                       lambda e: json_type(e) = 'OBJECT'
                            AND coalesce(json_type(e, '$.package'), 'NULL') IN ('NULL', 'VARCHAR')
                            AND (coalesce(json_type(e, '$.activetime'), 'NULL') IN ('NULL', 'BIGINT')
                                 OR (json_type(e, '$.activetime') = 'UBIGINT'
                                     AND TRY_CAST(json_extract_string(e, '$.activetime') AS BIGINT) IS NOT NULL)))), true)))
)
SELECT msg_offset, r.userId, r.day, r.data
FROM (SELECT msg_offset, json_transform(value, '{"userId": "BIGINT", "day": "VARCHAR", "data": [{"package": "VARCHAR", "activetime": "BIGINT"}]}') AS r FROM ok)
), seen AS (
    SELECT user_id, ts FROM user_behavior UNION ALL SELECT user_id, ts FROM ad_clicks
    UNION ALL SELECT user_id, ts FROM login_events
    UNION ALL SELECT userId, NULL FROM usage WHERE userId IS NOT NULL
), users AS (
    SELECT user_id, min(ts) AS first_seen, max(ts) AS last_seen FROM seen GROUP BY user_id
), shopped AS (
    SELECT user_id, count(*) FILTER (trim(behavior) = 'pv') AS views, count(*) FILTER (trim(behavior) = 'buy') AS purchases
    FROM user_behavior GROUP BY user_id
), top AS (
    SELECT user_id, category_id AS top_category FROM user_behavior
    WHERE trim(behavior) = 'pv' AND category_id IS NOT NULL GROUP BY user_id, category_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_id) = 1
), clicked AS (
    SELECT user_id, count(*) AS clicks FROM ad_clicks GROUP BY user_id
), failed AS (
    SELECT user_id, count(*) AS failed_logins FROM login_events WHERE trim(event_type) = 'fail' GROUP BY user_id
), used AS (
    SELECT userId AS user_id, sum(list_sum(list_transform(data, lambda r: r.activetime)))::BIGINT AS app_seconds FROM usage GROUP BY userId
)
SELECT user_id, first_seen, last_seen, coalesce(views, 0) AS views, coalesce(purchases, 0) AS purchases, top_category,
       coalesce(clicks, 0) AS clicks, coalesce(failed_logins, 0) AS failed_logins, coalesce(app_seconds, 0) AS app_seconds
FROM users LEFT JOIN shopped USING (user_id) LEFT JOIN top USING (user_id) LEFT JOIN clicked USING (user_id)
LEFT JOIN failed USING (user_id) LEFT JOIN used USING (user_id)
