"""Counting every message of a stream once, with a small state.

A message is ``(topic, partition, offset)``.  Offsets of a partition are cut
into ranges, and the state holds one compressed bitmap per range: a bit for
each offset that was seen.  Offsets have few gaps, so a range that was read to
its end takes a few dozen bytes, whatever the number of its messages.  Ranges
are spread over the tasks, so a busy partition is no bottleneck.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from regflow.sources.topics import MESSAGE_KEY

RANGE_OFFSETS = 1 << 16


def drop_redeliveries(stream: DataFrame) -> DataFrame:
    """The stream without repeated messages, however late a copy arrives and however often the query restarts."""
    times = [f.name for f in stream.schema if isinstance(f.dataType, T.TimestampType)]
    # Whole microseconds pass through Python unchanged in any time zone.
    narrow = stream.withColumns({name: F.unix_micros(name) for name in times})
    schema = narrow.schema

    def unseen(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            bits = np.frombuffer(zlib.decompress(state.get[0]), dtype=np.uint8)
            seen = np.unpackbits(bits).astype(bool)
        else:
            seen = np.zeros(RANGE_OFFSETS, dtype=bool)
        for rows in batches:
            place = rows["offset"].to_numpy() % RANGE_OFFSETS
            new = ~seen[place] & ~pd.Series(place).duplicated().to_numpy()
            seen[place] = True
            yield rows.loc[new, schema.names]
        state.update((zlib.compress(np.packbits(seen).tobytes()),))

    once = (narrow.withColumn("_range", F.floor(F.col("offset") / RANGE_OFFSETS)).groupBy("topic", "partition", "_range")
            .applyInPandasWithState(unseen, schema, "seen binary", "append", GroupStateTimeout.NoTimeout))
    return once.withColumns({name: F.timestamp_micros(name) for name in times}) if times else once
