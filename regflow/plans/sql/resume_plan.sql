WITH subs AS (SELECT groupid, unnest(list_distinct(topics)) AS topic, starting_offsets FROM group_subscriptions),
p AS (
  SELECT subs.groupid, b.topic, b."partition", b.first_offset, b.next_offset, subs.starting_offsets,
         s.until_offset, s.groupid IS NOT NULL AS has_row
  FROM subs JOIN bounds b ON b.topic = subs.topic
  LEFT JOIN store s ON s.groupid = subs.groupid AND s.topic = b.topic AND s."partition" = b."partition"),
q AS (
  SELECT *, coalesce(until_offset BETWEEN first_offset AND next_offset, false) AS ok FROM p)
SELECT groupid, topic, "partition",
       CASE WHEN ok THEN until_offset WHEN starting_offsets = 'latest' THEN next_offset ELSE first_offset END AS start_offset,
       CASE WHEN ok THEN 'stored' WHEN has_row THEN 'out_of_range' ELSE 'none' END AS source,
       next_offset - CASE WHEN ok THEN until_offset WHEN starting_offsets = 'latest' THEN next_offset ELSE first_offset END AS to_read
FROM q
