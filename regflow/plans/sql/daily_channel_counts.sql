SELECT day, channel, registrations, registrations / sum(registrations) OVER (PARTITION BY day) AS share
FROM (SELECT CAST(make_timestamp(us) AS DATE) AS day, channel, count(*) AS registrations FROM regs GROUP BY ALL)
