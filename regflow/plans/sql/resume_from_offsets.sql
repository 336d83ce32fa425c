WITH st AS (
  SELECT b.topic, b."partition",
         CASE WHEN s.until_offset BETWEEN b.first_offset AND b.next_offset THEN s.until_offset ELSE b.first_offset END AS start_offset
  FROM bounds b LEFT JOIN store s
    ON s.groupid = 'register_group_test' AND s.topic = b.topic AND s."partition" = b."partition"
  WHERE b.topic = 'register_topic')
SELECT m.topic, m."partition", m."offset", make_timestamp(epoch_us(m."timestamp")) AS "timestamp", m."value"
FROM msgs m JOIN st ON st.topic = m.topic AND st."partition" = m."partition"
WHERE m."offset" >= st.start_offset
