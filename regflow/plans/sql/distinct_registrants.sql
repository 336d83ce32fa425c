SELECT CAST(make_timestamp(us) AS DATE) AS day, channel, count(*) AS registrations,
       count(DISTINCT CASE WHEN field_0 <> '' THEN field_0 END) AS registrants
FROM regs GROUP BY ALL
