SELECT s.groupid, s.topic, s."partition", s.until_offset,
       CASE WHEN s.until_offset IS NOT NULL THEN count(*) FILTER (m."offset" < s.until_offset) END AS new_offset,
       CASE WHEN s.until_offset IS NOT NULL THEN count(*) FILTER (m."offset" >= s.until_offset) END AS unread
FROM store s JOIN msgs m ON m.topic = s.topic AND m."partition" = s."partition"
GROUP BY s.groupid, s.topic, s."partition", s.until_offset
