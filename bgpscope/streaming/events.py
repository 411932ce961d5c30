"""Attack events maintained incrementally from a stream of snapshots.

Snapshots arrive per collection in time order.  For every key (source,
prefix, origin) the state holds the open event's start and mitigator and
the last collection time seen.  Each micro-batch sorts the new snapshots
and emits one ``open`` record when an event opens and one
``close`` record when it ends at the first not-fully-mitigated snapshot, so
the records equal the batch events.  Gaps close nothing, hence no timeout.

Keys are many and have few snapshots each, so calling Python for every key
would take most of the time.  They are dealt out to a fixed number of groups by
a hash, and one call handles all keys of a group.

A snapshot at or before the key's last seen time cannot change the past;
it is reported as ``late`` instead, and the batch rebuild of the source's
events is the repair.  The state lives in the checkpoint and survives a
restart.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bgpscope.schemas import EVENT_KEY, SNAPSHOTS

CHANGE_SCHEMA = ("source string, prefix string, origin_asn long, change string, "
                 "at timestamp, started_at timestamp, mitigator_asn long")
#: Of each key of a group: start and mitigator of its open event and its last collection time, pickled.
STATE_SCHEMA = "keys binary"
#: Groups of keys.  The checkpoint depends on this number.
KEY_GROUPS = 1024
NO_TIME = np.iinfo(np.int64).min
CHANGE_COLUMNS = ["source", "prefix", "origin_asn", "change", "at", "started_at",
                  "mitigator_asn"]

# The state function is shipped to the Python workers by value, so executors
# need pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _whole(numbers: pd.Series) -> list[int | None]:
    """Whole numbers of a column, which pandas holds as fractions where some are NULL."""
    return [None if pd.isna(n) else int(n) for n in numbers.tolist()]


def _times(times: pd.Series) -> list[int]:
    return times.to_numpy("datetime64[us]").astype("int64").tolist()


def _changes(group: tuple, batches: Iterator[pd.DataFrame],
             state: GroupState) -> Iterator[pd.DataFrame]:
    keys = pickle.loads(state.get[0]) if state.exists else {}
    rows = [row for batch in batches
            for row in zip(_times(batch["collection_ts"]), batch["source"], batch["prefix"], _whole(batch["origin_asn"]),
                           batch["is_fully_mitigated"], _whole(batch["mitigator_asn"]))]
    rows.sort(key=lambda row: row[0])
    out = []
    for ts, source, prefix, origin, full, mitigator in rows:
        key = source, prefix, origin
        open_start, open_mitigator, last_ts = keys.get(key, (None, None, None))
        if last_ts is not None and ts <= last_ts:
            out.append((*key, "late", ts, NO_TIME if open_start is None else open_start, mitigator))
            continue
        if full and open_start is None:
            open_start, open_mitigator = ts, mitigator
            out.append((*key, "open", ts, ts, mitigator))
        elif not full and open_start is not None:
            out.append((*key, "close", ts, open_start, open_mitigator))
            open_start, open_mitigator = None, None
        keys[key] = open_start, open_mitigator, ts
    state.update((pickle.dumps(keys, protocol=4),))
    if out:
        found = dict(zip(CHANGE_COLUMNS, zip(*out)))
        for name in ("at", "started_at"):
            found[name] = np.array(found[name], dtype="datetime64[us]").astype("datetime64[ns]")
        for name in ("origin_asn", "mitigator_asn"):
            found[name] = pd.array(found[name], dtype="Int64")
        yield pd.DataFrame(found)


def event_changes(snapshots: DataFrame) -> DataFrame:
    """Open, close and late records per key, from a snapshot stream."""
    group = F.pmod(F.xxhash64(*EVENT_KEY), F.lit(KEY_GROUPS)).alias("key_group")
    return (snapshots.select(*EVENT_KEY, "collection_ts", "is_fully_mitigated", "mitigator_asn", group)
            .groupBy("key_group")
            .applyInPandasWithState(_changes, CHANGE_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.NoTimeout))


def start_event_changes(spark: SparkSession, landing: str, output: str, checkpoint: str,
                        available_now: bool = True,
                        max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """Stream snapshot files from ``landing`` into change records under ``output``.

    Records are appended to a Parquet table with the checkpoint's
    exactly-once file sink.
    """
    reader = spark.readStream.schema(SNAPSHOTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    changes = event_changes(reader.parquet(landing))
    writer = (changes.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_changes(spark: SparkSession, output: str) -> DataFrame:
    """Open and close records written so far (late records excluded)."""
    return (spark.read.schema(CHANGE_SCHEMA).parquet(output)
            .filter(F.col("change").isin("open", "close")))


def read_late(spark: SparkSession, output: str) -> DataFrame:
    """Snapshots that arrived at or before their key's last seen time."""
    return spark.read.schema(CHANGE_SCHEMA).parquet(output).filter(F.col("change") == "late")
