WITH latest AS (
  SELECT groupid, topic, "partition", arg_max(until_offset, commit_id) AS until_offset
  FROM offset_commits GROUP BY ALL)
SELECT * FROM latest
UNION ALL
SELECT s.* FROM store s
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.groupid = s.groupid AND l.topic = s.topic AND l."partition" = s."partition")
