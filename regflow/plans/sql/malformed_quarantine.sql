SELECT topic, "partition", "offset",
       CASE WHEN "value" IS NULL THEN 'null_value' ELSE 'field_count' END AS reason,
       CAST(len(f) AS INTEGER) AS field_count, "value"
FROM parsed WHERE "value" IS NULL OR len(f) <> 3
