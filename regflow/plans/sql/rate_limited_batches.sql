SELECT topic, "partition", "offset",
       (row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1) // 300 AS batch_no
FROM msgs
