WITH marked AS (
  SELECT *, channel IS DISTINCT FROM lag(channel) OVER w AS starts
  FROM regs WHERE field_0 <> ''
  WINDOW w AS (PARTITION BY field_0 ORDER BY us, "partition", "offset")),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY field_0 ORDER BY us, "partition", "offset") AS period_no FROM marked),
periods AS (
  SELECT field_0 AS registrant, period_no::BIGINT AS period_no, any_value(channel) AS channel,
         min("timestamp") AS valid_from, count(*) AS registrations
  FROM numbered GROUP BY field_0, period_no)
SELECT registrant, period_no, channel, valid_from,
       lead(valid_from) OVER (PARTITION BY registrant ORDER BY period_no) AS valid_to, registrations
FROM periods
