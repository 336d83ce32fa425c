SELECT commit_id, groupid, topic, "partition", prev AS previous_offset, until_offset,
       make_timestamp(epoch_us(committed_at)) AS committed_at
FROM (SELECT *, lag(until_offset) OVER (PARTITION BY groupid, topic, "partition" ORDER BY commit_id) AS prev
      FROM (SELECT DISTINCT * FROM offset_commits))
WHERE until_offset < prev
