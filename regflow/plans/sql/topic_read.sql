SELECT topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp", "key", "value"
FROM msgs WHERE topic IN ('register_topic', 'register_retry')
