SELECT topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp",
       epoch_us(ahead) - epoch_us("timestamp") AS lateness_us
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead FROM msgs)
WHERE "timestamp" < ahead
