SELECT log_file, line_no, CAST((row_number() OVER (ORDER BY log_file, line_no) + 1) % 10 AS INTEGER) AS "partition"
FROM register_lines
