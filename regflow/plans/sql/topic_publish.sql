SELECT 'register_topic' AS topic, CAST(NULL AS BLOB) AS "key", encode(line) AS "value" FROM register_lines
