SELECT log_file, count(*) AS "lines",
       count(*) FILTER (WHERE ok) AS valid_lines, count(*) FILTER (WHERE NOT ok) AS invalid_lines,
       count(*) FILTER (WHERE line = '') AS empty_lines, count(*) FILTER (WHERE seen > 1) AS repeated_lines
FROM (SELECT log_file, line, len(string_split(rtrim(line, chr(9)), chr(9))) = 3 AS ok,
             row_number() OVER (PARTITION BY line ORDER BY log_file, line_no) AS seen
      FROM register_lines)
GROUP BY log_file
