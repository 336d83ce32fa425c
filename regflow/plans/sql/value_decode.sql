SELECT topic, "partition", "offset", text FROM decoded
