WITH f AS (
  SELECT topic, "partition", "value", min("offset") AS first_offset FROM msgs
  WHERE "value" IS NOT NULL GROUP BY ALL),
t AS (
  SELECT m.topic, m."partition", make_timestamp(epoch_us(m."timestamp") // 60000000 * 60000000) AS "minute",
         coalesce(m."offset" > f.first_offset, false) AS retry
  FROM msgs m LEFT JOIN f ON f.topic = m.topic AND f."partition" = m."partition" AND f."value" = m."value")
SELECT topic, "partition", "minute", count(*) AS messages, count(*) FILTER (WHERE retry) AS retries,
       count(*) FILTER (WHERE retry) / count(*) AS retry_share
FROM t GROUP BY ALL
