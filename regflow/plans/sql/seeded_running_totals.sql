WITH switch AS (
  SELECT b."partition", CASE WHEN s.until_offset BETWEEN first_offset AND next_offset THEN s.until_offset ELSE first_offset END AS start_offset
  FROM bounds b LEFT JOIN store s ON s.topic = b.topic AND s."partition" = b."partition" AND groupid = 'register_group_test'
  WHERE b.topic = 'register_topic')
SELECT channel, count(*) FILTER ("offset" < start_offset) AS history, count(*) FILTER ("offset" >= start_offset) AS live, count(*) AS total
FROM regs JOIN switch USING ("partition") GROUP BY channel
