WITH read AS (
  SELECT 'register_group_test' AS groupid, topic, "partition", max("offset") + 1 AS until_offset
  FROM msgs WHERE topic = 'register_topic' GROUP BY ALL)
SELECT * FROM read
UNION ALL
SELECT s.* FROM store s
WHERE NOT EXISTS (SELECT 1 FROM read r WHERE r.groupid = s.groupid AND r.topic = s.topic AND r."partition" = s."partition")
