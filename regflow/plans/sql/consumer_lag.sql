SELECT s.groupid, s.topic, s."partition", s.until_offset, b.first_offset, b.next_offset AS log_end,
       CASE WHEN b.first_offset IS NULL THEN 'no_messages' WHEN s.until_offset IS NULL THEN 'unknown'
            WHEN s.until_offset > b.next_offset THEN 'ahead' WHEN s.until_offset < b.first_offset THEN 'expired'
            ELSE 'ok' END AS status,
       CASE WHEN b.first_offset IS NULL OR s.until_offset IS NULL THEN NULL
            WHEN s.until_offset > b.next_offset THEN 0
            WHEN s.until_offset < b.first_offset THEN b.next_offset - b.first_offset
            ELSE b.next_offset - s.until_offset END AS lag
FROM store s LEFT JOIN bounds b ON b.topic = s.topic AND b."partition" = s."partition"
