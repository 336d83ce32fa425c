SELECT topic, "partition", messages, messages / sum(messages) OVER (PARTITION BY topic) AS share,
       messages / avg(messages) OVER (PARTITION BY topic) - 1 AS deviation
FROM (SELECT topic, "partition", count(*) AS messages FROM msgs GROUP BY ALL)
