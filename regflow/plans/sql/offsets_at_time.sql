SELECT topic, "partition",
       min("offset") FILTER (WHERE epoch_us("timestamp") >= epoch_us(TIMESTAMPTZ '2026-03-05 12:00:00+00')) AS "offset"
FROM topic_records GROUP BY ALL
