SELECT channel, count(*) AS total FROM regs GROUP BY channel
