WITH h AS (SELECT make_timestamp(us // 3600000000 * 3600000000) AS "hour", field_0, code FROM regs),
t AS (SELECT "hour", count(*) AS registrations FROM h GROUP BY 1),
r AS (
  SELECT "hour", field_0, n, row_number() OVER (PARTITION BY "hour" ORDER BY n DESC, field_0) AS k
  FROM (SELECT "hour", field_0, count(*) AS n FROM h WHERE field_0 <> '' GROUP BY ALL)),
c AS (
  SELECT "hour", code, n, row_number() OVER (PARTITION BY "hour" ORDER BY n DESC, code) AS k
  FROM (SELECT "hour", code, count(*) AS n FROM h WHERE code <> '' GROUP BY ALL))
SELECT t."hour", t.registrations, r.field_0 AS top_registrant, r.n / t.registrations AS top_registrant_share,
       c.code AS top_code, c.n / t.registrations AS top_code_share
FROM t LEFT JOIN r ON r."hour" = t."hour" AND r.k = 1 LEFT JOIN c ON c."hour" = t."hour" AND c.k = 1
