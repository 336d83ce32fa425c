SELECT topic, "partition", make_timestamp(epoch_us("timestamp") // 3600000000 * 3600000000) AS "hour",
       count(*) AS messages,
       count(*) FILTER (WHERE "value" IS NULL OR len(f) <> 3) AS invalid,
       count(*) FILTER (WHERE "value" IS NULL) AS null_values,
       count(*) FILTER (WHERE "value" IS NULL OR len(f) <> 3) / count(*) AS invalid_share
FROM parsed GROUP BY ALL
