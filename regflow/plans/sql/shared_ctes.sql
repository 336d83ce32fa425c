msgs AS (
  SELECT DISTINCT ON (topic, "partition", "offset")
         topic, "partition", "offset", "timestamp", timestamp_type, "key", "value"
  FROM topic_records),
decoded AS (SELECT *, {utf8_text} AS text FROM msgs),
parsed AS (SELECT *, string_split(rtrim(text, chr(9)), chr(9)) AS f FROM decoded),
regs_all AS (
  SELECT topic, "partition", "offset", "timestamp", epoch_us("timestamp") AS us,
         f[1] AS field_0, f[2] AS code, f[3] AS field_2,
         CASE f[2] WHEN '1' THEN 'PC' WHEN '2' THEN 'APP' ELSE 'Other' END AS channel
  FROM parsed WHERE "value" IS NOT NULL AND len(f) = 3),
regs AS (SELECT * FROM regs_all WHERE topic = 'register_topic'),
store AS (
  SELECT DISTINCT ON (groupid, topic, "partition") groupid, topic, "partition", until_offset
  FROM offset_store),
bounds AS (
  SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS next_offset
  FROM topic_records GROUP BY ALL)
