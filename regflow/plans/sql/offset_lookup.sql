SELECT topic, "partition", until_offset FROM store
WHERE groupid = 'register_group_test' AND topic IN ('register_topic')
