WITH d AS (
  SELECT make_timestamp(us // 3600000000 * 3600000000) AS "hour",
         us - epoch_us(CASE WHEN regexp_full_match(field_2, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                            THEN TRY_CAST(field_2 AS TIMESTAMP) END) AS delay
  FROM regs)
SELECT "hour", count(*) AS records, count(*) - count(delay) AS untimed, quantile_disc(delay, 0.5) AS median_us,
       quantile_disc(delay, 0.95) AS p95_us, max(delay) AS max_us
FROM d GROUP BY ALL
