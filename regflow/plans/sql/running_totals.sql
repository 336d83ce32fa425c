WITH b AS (SELECT (us // 3000000 + 1) * 3000000 AS e, channel, count(*) AS n FROM regs GROUP BY ALL),
cum AS (SELECT e, channel, sum(n) OVER (PARTITION BY channel ORDER BY e) AS total FROM b),
g AS (SELECT unnest(generate_series(min(e), max(e), 3000000)) AS e FROM b),
gc AS (SELECT g.e, c.channel FROM g, (SELECT DISTINCT channel FROM b) c)
SELECT make_timestamp(gc.e) AS batch_end, gc.channel, CAST(cum.total AS BIGINT) AS total
FROM gc ASOF JOIN cum ON gc.channel = cum.channel AND gc.e >= cum.e
