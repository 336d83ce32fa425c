"""regflow: registration-stream analytics on Spark.

Registration logs are published to a message topic, consumers read the topic,
keep well-formed records, label each with the channel it came from and count
them in sliding windows and as running totals, while consumer groups store how
far they have read.  Every job here is a DataFrame-to-DataFrame function that
serves batch tables (topic archives, log tables) and Structured Streaming
sources alike.

Subpackages:

* ``regflow.functions`` - column expressions: UTF-8 repair, the three-field
  record check, channel labels and epoch-aligned time bins.
* ``regflow.sources`` - readers and writers: archived topic messages, log text
  files, topic sinks and the JDBC offset store.
* ``regflow.operators`` - the jobs themselves (records, counts, offsets,
  publishing, data-quality reports).
* ``regflow.streaming`` - the live consumer: windows, running totals and offset
  commits on Structured Streaming.
* ``regflow.plans`` - ready-made reports that read a folder of tables.
"""

__version__ = "0.1.0"
