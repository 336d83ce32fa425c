WITH w AS (
  SELECT s, channel, count(*) AS n
  FROM (SELECT (us // 6000000 - k) * 6000000 AS s, channel FROM regs, range(0, 10) r(k)) GROUP BY ALL),
d AS (SELECT CAST(make_timestamp(s) AS DATE) AS day, channel, s, n,
             max(n) OVER (PARTITION BY CAST(make_timestamp(s) AS DATE), channel) AS mx FROM w)
SELECT day, channel, make_timestamp(min(s)) AS peak_start, n AS peak FROM d WHERE n = mx GROUP BY day, channel, n
