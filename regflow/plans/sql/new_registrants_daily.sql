WITH r AS (
  SELECT CAST(make_timestamp(us) AS DATE) AS day, us, "partition", "offset", channel, field_0 FROM regs WHERE field_0 <> ''),
f AS (SELECT DISTINCT ON (field_0) day, channel FROM r ORDER BY field_0, us, "partition", "offset"),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM r),
grid AS (SELECT day, channel FROM days, (VALUES ('PC'), ('APP'), ('Other')) AS c(channel))
SELECT g.day, g.channel, count(*) FILTER (WHERE f.day = g.day) AS new_registrants, count(f.day) AS total_registrants
FROM grid g LEFT JOIN f ON f.channel = g.channel AND f.day <= g.day GROUP BY ALL
