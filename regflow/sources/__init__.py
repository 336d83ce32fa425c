"""Readers and writers: topic archives, log files, topic sinks, the offset store."""
