WITH w AS (SELECT DISTINCT commit_id, groupid, topic, "partition", until_offset, committed_at FROM offset_commits),
m AS (
  SELECT topic, "partition", epoch_us("timestamp") AS us,
         max("offset") OVER (PARTITION BY topic, "partition" ORDER BY epoch_us("timestamp")
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mx
  FROM msgs)
SELECT w.commit_id, w.groupid, w.topic, w."partition", w.until_offset,
       make_timestamp(epoch_us(w.committed_at)) AS committed_at,
       m.mx + 1 AS log_end, m.mx + 1 - w.until_offset AS lag
FROM w ASOF LEFT JOIN m
  ON w.topic = m.topic AND w."partition" = m."partition" AND epoch_us(w.committed_at) >= m.us
