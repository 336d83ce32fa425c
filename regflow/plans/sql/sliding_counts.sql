SELECT make_timestamp(s) AS window_start, make_timestamp(s + 60000000) AS window_end,
       channel, count(*) AS registrations
FROM (SELECT (us // 6000000 - k) * 6000000 AS s, channel FROM regs, range(0, 10) r(k))
GROUP BY ALL
