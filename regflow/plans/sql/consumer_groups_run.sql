WITH subs AS (
  SELECT groupid, unnest(list_distinct(topics)) AS topic, starting_offsets, max_rate_per_partition * batch_seconds AS cap
  FROM group_subscriptions),
starts AS (
  SELECT groupid, topic, "partition", cap,
         CASE WHEN until_offset BETWEEN first_offset AND next_offset THEN until_offset
              WHEN starting_offsets = 'latest' THEN next_offset ELSE first_offset END AS start_offset
  FROM subs JOIN bounds USING (topic) LEFT JOIN store USING (groupid, topic, "partition"))
SELECT groupid, topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(*) AS records,
       CASE WHEN cap >= 1 THEN CAST(ceil(count(*) / cap) AS BIGINT) ELSE 1 END AS batches
FROM starts JOIN msgs USING (topic, "partition") WHERE "offset" >= start_offset
GROUP BY groupid, topic, "partition", cap
