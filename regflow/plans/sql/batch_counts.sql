SELECT make_timestamp((us // 3000000 + 1) * 3000000) AS batch_end, channel, count(*) AS registrations
FROM regs GROUP BY ALL
