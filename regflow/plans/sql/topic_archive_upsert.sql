SELECT topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp",
       timestamp_type, "key", "value", CAST(make_timestamp(epoch_us("timestamp")) AS DATE) AS "date"
FROM msgs
