SELECT topic, "partition", "offset", make_timestamp(us) AS event_time,
       field_0, code, field_2, channel
FROM regs_all
