WITH files AS (
  SELECT log_file, regexp_extract(log_file, '\d{4}-\d{2}-\d{2}') AS day, list(line ORDER BY line_no) AS texts
  FROM register_lines GROUP BY log_file),
copied AS (
  SELECT b.log_file, coalesce(list_max(list_filter(range(1, least(len(a.texts), len(b.texts)) + 1),
           lambda k: a.texts[len(a.texts) - k + 1:] = b.texts[:k])), 0) AS n
  FROM files a JOIN files b ON a.day <> '' AND b.day <> '' AND try_cast(b.day AS DATE) = try_cast(a.day AS DATE) + 1
   AND regexp_replace(a.log_file, '\d{4}-\d{2}-\d{2}', '|') = regexp_replace(b.log_file, '\d{4}-\d{2}-\d{2}', '|')),
placed AS (SELECT *, row_number() OVER (PARTITION BY log_file ORDER BY line_no) AS place FROM register_lines)
SELECT p.log_file, p.line_no, encode(p.line) AS "value"
FROM placed p LEFT JOIN copied c ON c.log_file = p.log_file
WHERE p.place > coalesce(c.n, 0)
