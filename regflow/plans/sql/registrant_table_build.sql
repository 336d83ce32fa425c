SELECT field_0 AS registrant,
       min("timestamp") AS first_time, (array_agg(channel ORDER BY us, "partition", "offset"))[1] AS first_channel,
       max("timestamp") AS latest_time, (array_agg(channel ORDER BY us, "partition", "offset"))[-1] AS latest_channel,
       count(*) AS registrations
FROM regs WHERE field_0 <> '' GROUP BY field_0
