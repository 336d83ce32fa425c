SELECT batch_no, topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(*) AS records
FROM (SELECT topic, "partition", "offset",
             (row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1) // 300 AS batch_no FROM msgs)
GROUP BY ALL
