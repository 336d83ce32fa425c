WITH writes AS (SELECT DISTINCT * FROM offset_commits WHERE topic = 'register_topic'),
moves AS (
  SELECT *, lag(until_offset) OVER (PARTITION BY groupid, "partition" ORDER BY commit_id) AS previous_offset FROM writes),
readings AS (
  SELECT m.groupid, r.channel, r."partition", r."offset", count(*) AS n
  FROM moves m JOIN regs r ON r."partition" = m."partition" AND r."offset" >= previous_offset AND r."offset" < until_offset
  GROUP BY ALL)
SELECT groupid, channel, count(*) AS registrations, CAST(sum(n) AS BIGINT) AS counted, count(*) FILTER (n > 1) AS repeated
FROM readings GROUP BY ALL
