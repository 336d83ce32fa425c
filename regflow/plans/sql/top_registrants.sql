WITH c AS (SELECT field_0 AS registrant, count(*) AS n FROM regs_all GROUP BY 1),
t AS (SELECT sum(n) AS total FROM c)
SELECT CAST(row_number() OVER (ORDER BY n DESC, registrant) AS INTEGER) AS "rank", registrant,
       n AS registrations, n / total AS share
FROM c, t WHERE registrant <> '' ORDER BY n DESC, registrant LIMIT 20
