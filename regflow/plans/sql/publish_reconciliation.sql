WITH l AS (SELECT line AS text, count(*) AS c FROM register_lines GROUP BY 1),
t AS (SELECT text, count(*) AS c FROM decoded WHERE topic = 'register_topic' AND "value" IS NOT NULL GROUP BY 1)
SELECT coalesce(l.text, t.text) AS text, coalesce(l.c, 0) AS log_count, coalesce(t.c, 0) AS topic_count,
       coalesce(t.c, 0) - coalesce(l.c, 0) AS difference
FROM l FULL JOIN t ON l.text = t.text WHERE coalesce(l.c, 0) <> coalesce(t.c, 0)
