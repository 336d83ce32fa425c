SELECT groupid, make_timestamp(epoch_us(committed_at) // 3600000000 * 3600000000) AS "hour",
       count(*) AS writes, CAST(sum(until_offset - prev) AS BIGINT) AS advanced,
       count(*) FILTER (WHERE until_offset < prev) AS rewinds
FROM (SELECT *, lag(until_offset) OVER (PARTITION BY groupid, topic, "partition" ORDER BY commit_id) AS prev
      FROM (SELECT DISTINCT * FROM offset_commits))
WHERE prev IS NOT NULL GROUP BY ALL
