SELECT topic, "partition", "value", count(*) AS copies, min("offset") AS first_offset,
       max("offset") AS last_offset, epoch_us(max("timestamp")) - epoch_us(min("timestamp")) AS span_us
FROM msgs WHERE "value" IS NOT NULL GROUP BY topic, "partition", "value" HAVING count(*) >= 2
