WITH steps AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
  FROM msgs)
SELECT topic, "partition", clock AS silent_from, "timestamp" AS silent_to, "offset" AS resumed_offset
FROM steps WHERE "timestamp" >= clock + INTERVAL 60 SECOND
UNION ALL
SELECT topic, "partition", max("timestamp"), NULL, NULL FROM msgs
GROUP BY ALL HAVING max("timestamp") + INTERVAL 60 SECOND <= (SELECT max("timestamp") FROM msgs)
