"""Replay-safe storage of routes, snapshots and events on plain Parquet.

Tables are folders of Parquet files.  No table format with transactions is
assumed, so a plan never overwrites a path it reads.

* Routes, runs and snapshots are stored by ``source`` and collection.  Every
  write adds one folder, which holds its rows in one partition per source and year, and
  then a list of the collections it replaces, with their numbers of rows.  A write counts once that
  list is complete.  Of each collection only the rows of its newest write are
  read, so writing a collection again replaces exactly its rows, also by none,
  and touches no other collection.  A run brings a few hundred routes; with a
  folder for each run or day, opening, moving and listing files would take most
  of the time once a store holds years.  Instead the collections of a file follow
  each other, so Parquet's statistics lead a reader to the ones it wants.  Feeds
  and stored tables come in that order, but for late rows, and are written as
  they come; rows in no order are sorted first.
* Events are partitioned by ``source``; a rebuild replaces the source's partition.
  Spark writes replaced partitions aside and moves them into place one by one at
  the end.  A job that dies while moving can leave some of them old; running it
  again completes them.  Each replaced partition also gets one marker row without
  data, so that a rebuild without any row empties it; readers skip markers.
* Small tables that are replaced as a whole (the registry and its history) are
  kept as numbered versions.  A version counts once Spark has marked its write
  as complete, so readers see the old table until the new one is whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from bgpscope.schemas import (EVENT_COLUMNS, ROUTE_COLUMNS, ROUTES, RUNS, SNAPSHOTS, SNAPSHOT_KEY,
                              SNAPSHOT_MEASURES)

WRITE_KEY = "write"
SOURCE_KEY = "source_key"
PERIOD_KEY = "collection_us_year"
COLLECTION = [SOURCE_KEY, "collection"]
YEAR_US = 365 * 24 * 60 * 60 * 1_000_000
NO_TIME = -2**63
# Files that a task fills at the same time; together they buffer as much as one file does by default (128 MB).
OPEN_FILES = 8
FILE_BUFFER = 16 * 1024 * 1024


def new_location(root: str, name: str) -> str:
    """A fresh folder name under ``root`` for one run of one job."""
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


# Collections --------------------------------------------------------------------

def _source_key() -> Column:
    return F.coalesce(F.concat(F.lit("of-"), F.col("source")), F.lit("none")).alias(SOURCE_KEY)


def _collection(ts_col: str) -> Column:
    """The collection time in epoch microseconds; never NULL, so that it can be joined on."""
    return F.coalesce(F.unix_micros(F.col(ts_col)), F.lit(NO_TIME)).alias("collection")


def _period(us: Column) -> Column:
    return F.when(us == NO_TIME, us).otherwise(us - F.pmod(us, F.lit(YEAR_US))).alias(PERIOD_KEY)


def _complete_writes(spark: SparkSession, table: str) -> list[str]:
    return [name.split("=")[1] for name in _folders(spark, f"{table}/collections/{WRITE_KEY}=*/_SUCCESS")]


def _replaced_collections(spark: SparkSession, table: str, writes: list[str]) -> DataFrame:
    """One row per write and collection that it replaced."""
    listed = spark.read.schema(f"{SOURCE_KEY} string, collection long, {WRITE_KEY} string").parquet(f"{table}/collections")
    return listed.where(F.col(WRITE_KEY).isin(writes))


@contextmanager
def _files_kept_open(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes fill several files at once instead of sorting a task's rows by partition.

    Should a task meet more than ``OPEN_FILES`` partitions, Spark sorts the rest of its rows.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def replace_collections(rows: DataFrame, table: str, ts_col: str, replaced: DataFrame | None = None,
                        as_they_come: bool = False) -> int:
    """Store ``rows`` in place of what is stored of their collections; return their number.

    ``replaced`` (``source`` and ``ts_col``) names collections that are replaced
    even if ``rows`` has none of their rows.  Rows that already come more or less in the
    order of their collections, like those of a feed or a stored table, can be written
    ``as_they_come``, so that no task has to hold its rows; others are sorted first.
    """
    spark = rows.sparkSession
    last = _folders(spark, f"{table}/*/{WRITE_KEY}=*")[-1:] or ["=0"]
    write = f"{WRITE_KEY}={int(last[0].split('=')[1].split('-')[0]) + 1:09d}-{uuid.uuid4().hex[:8]}"
    keyed = rows.select("*", _source_key(), _period(_collection(ts_col)))
    if as_they_come:
        with _files_kept_open(spark):
            keyed.write.partitionBy(SOURCE_KEY, PERIOD_KEY).option("parquet.block.size", FILE_BUFFER).parquet(f"{table}/rows/{write}")
    else:
        keyed.sortWithinPartitions(SOURCE_KEY, PERIOD_KEY, ts_col).write.partitionBy(SOURCE_KEY, PERIOD_KEY).parquet(f"{table}/rows/{write}")
    stored = spark.read.schema(rows.select("source", ts_col).schema).parquet(f"{table}/rows/{write}")
    counts = stored.select(_source_key(), _collection(ts_col), F.lit(1).alias("n"))
    if replaced is not None:
        counts = counts.union(collection_keys(replaced, ts_col).withColumn("n", F.lit(0)))
    counts.groupBy(*COLLECTION).agg(F.sum("n").alias("stored")).write.parquet(f"{table}/collections/{write}")
    listed = spark.read.schema("stored long").parquet(f"{table}/collections/{write}")
    return listed.agg(F.coalesce(F.sum("stored"), F.lit(0))).first()[0]


def collection_keys(rows: DataFrame, ts_col: str) -> DataFrame:
    """One row per collection that ``rows`` belong to."""
    return rows.select(_source_key(), _collection(ts_col)).distinct()


def collection_names(rows: DataFrame, ts_col: str) -> DataFrame:
    """The collections that rows belong to, computed once, for reading only those."""
    return collection_keys(rows, ts_col).checkpoint()


def read_collections(spark: SparkSession, table: str, schema: StructType, ts_col: str,
                     collections: DataFrame | None = None, source: str | None = None) -> DataFrame:
    """Stored rows; none where nothing has been stored yet.

    ``collections`` (see :func:`collection_names`) and ``source`` restrict what
    is read of the files.  Lists of collections have one short row per run,
    so they go to the rows, which stay where they are.
    """
    writes = _complete_writes(spark, table)
    if not writes:
        return spark.createDataFrame([], schema)
    names = schema.names + [ts_col] * (ts_col not in schema.names)
    keys = [StructField(WRITE_KEY, StringType()), StructField(SOURCE_KEY, StringType()), StructField(PERIOD_KEY, LongType())]
    fields = [*schema.fields, *[StructField(n, TimestampType()) for n in names[len(schema.names):]], *keys]
    rows = spark.read.schema(StructType(fields)).parquet(f"{table}/rows")
    rows = rows.where(F.col(WRITE_KEY).isin(writes))
    if source is not None:
        rows = rows.where(F.col(SOURCE_KEY) == f"of-{source}")
    if collections is not None:
        # Their span filters the scan; without a time there is nothing to compare.
        timed = F.when(F.col("collection") != NO_TIME, F.col("collection"))
        span = collections.agg(F.min(timed), F.max(timed)).first()
        within = F.col(ts_col).between(*[F.timestamp_micros(F.lit(us).cast("long")) for us in span])
        years = [year for (year,) in collections.select(_period(F.col("collection"))).distinct().collect()]
        rows = rows.where(F.col(PERIOD_KEY).isin(years)).where(within | F.col(ts_col).isNull())
    if collections is not None or len(writes) > 1:
        rows = rows.withColumn("collection", _collection(ts_col))
    if collections is not None:
        rows = rows.join(F.broadcast(collections), COLLECTION, "left_semi")
    if len(writes) > 1:
        listed = _replaced_collections(spark, table, writes)
        newest = listed.groupBy(*COLLECTION).agg(F.max(WRITE_KEY).alias("newest"), F.count(F.lit(1)).alias("times"))
        old = listed.join(newest.where("times > 1"), COLLECTION).where(F.col(WRITE_KEY) < F.col("newest"))
        rows = rows.join(F.broadcast(old.select(WRITE_KEY, *COLLECTION)), [WRITE_KEY, *COLLECTION], "left_anti")
    return rows.select(*schema.names)


# Sources ------------------------------------------------------------------------

def _dynamic_overwrite(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(SOURCE_KEY).parquet(path))


def replace_sources(rows: DataFrame, replaced: DataFrame, table: str) -> None:
    """Store events in place of all events of their sources and of those in ``replaced``."""
    both = rows.unionByName(replaced.select("source").distinct(), allowMissingColumns=True)
    _dynamic_overwrite(both.select("*", _source_key()).hint("rebalance", SOURCE_KEY), table)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _folders(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the ``write`` or ``version`` folders in the paths that match, oldest first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted({part for f in found or [] for part in f.getPath().toString().split("/")[-2:] if part.startswith((f"{WRITE_KEY}=", "version-"))})


# Routes -------------------------------------------------------------------------

def append_routes(routes: DataFrame, table: str, columns: list[str] | None = None,
                  replaced: DataFrame | None = None, as_they_come: bool = True) -> int:
    """Store routes by source and collection; return the rows written.

    Collections present in ``routes``, and those named in ``replaced``
    (``source``, ``collected_at``) even if no route of theirs is left, replace
    what is stored of them; other collections are untouched.  Routes in no order
    of collections should be sorted (``as_they_come=False``).
    """
    return replace_collections(routes.select(*(columns or ROUTE_COLUMNS)), table, "collected_at", replaced, as_they_come)


def route_schema(columns: list[str]) -> StructType:
    fields = {f.name: f for f in ROUTES.fields}
    fields["is_fallback"] = StructField("is_fallback", BooleanType(), True)
    return StructType([fields[c] for c in columns])


def read_routes(spark: SparkSession, table: str, columns: list[str] | None = None,
                collections: DataFrame | None = None) -> DataFrame:
    """Read a routes table back, or only the named collections of it."""
    return read_collections(spark, table, route_schema(columns or ROUTE_COLUMNS), "collected_at", collections)


# Runs ---------------------------------------------------------------------------

def write_runs(runs: DataFrame, table: str) -> None:
    """Store run rows, each with its collection."""
    replace_collections(runs.select(*RUNS.names), table, "collected_at")


def read_runs(spark: SparkSession, table: str, collections: DataFrame | None = None) -> DataFrame:
    return read_collections(spark, table, RUNS, "collected_at", collections)


# Snapshots ----------------------------------------------------------------------

def merge_snapshots(stored: DataFrame, fresh: DataFrame, as_of) -> DataFrame:
    """Full outer merge on the snapshot key.

    A fresh row replaces the five measures of a stored row (a NULL mitigator
    included) and keeps the stored ``id`` and ``created_at``; unmatched rows
    of either side stay.  New rows get an id hashed from their key.  The side
    is chosen by a presence flag, never by ``coalesce`` on the measures.
    """
    from bgpscope.operators.reports import _ts
    s = stored.select(*SNAPSHOT_KEY, *[F.col(c).alias("_s_" + c) for c in SNAPSHOT_MEASURES],
                      "id", "created_at", F.lit(True).alias("_in_stored"))
    f = fresh.select(*SNAPSHOT_KEY, *[F.col(c).alias("_f_" + c) for c in SNAPSHOT_MEASURES],
                     F.lit(True).alias("_in_fresh"))
    m = s.join(f, SNAPSHOT_KEY, "full_outer")
    in_fresh = F.coalesce(F.col("_in_fresh"), F.lit(False))
    measures = [F.when(in_fresh, F.col("_f_" + c)).otherwise(F.col("_s_" + c)).alias(c)
                for c in SNAPSHOT_MEASURES]
    new_id = F.xxhash64(*[F.col(c) for c in SNAPSHOT_KEY])
    return m.select(
        *SNAPSHOT_KEY, *measures,
        F.when(F.col("_in_stored").isNotNull(), F.col("id")).otherwise(new_id).alias("id"),
        F.when(F.col("_in_stored").isNotNull(), F.col("created_at"))
        .otherwise(_ts(as_of)).alias("created_at"))


def stamp_snapshots(snapshots: DataFrame, created_at) -> DataFrame:
    """Give computed snapshots an id (hash of the key) and a creation time."""
    from bgpscope.operators.reports import _ts
    return snapshots.select("*", F.xxhash64(*[F.col(c) for c in SNAPSHOT_KEY]).alias("id"),
                            _ts(created_at).alias("created_at"))


def write_snapshots(snapshots: DataFrame, table: str, as_they_come: bool = False) -> None:
    replace_collections(snapshots, table, "collection_ts", as_they_come=as_they_come)


STORED_SNAPSHOTS = StructType([*SNAPSHOTS.fields, StructField("id", LongType()), StructField("created_at", TimestampType())])


def read_snapshots(spark: SparkSession, table: str, collections: DataFrame | None = None) -> DataFrame:
    return read_collections(spark, table, STORED_SNAPSHOTS, "collection_ts", collections)


def has_later_snapshots(spark: SparkSession, table: str, source: str, at_us: int) -> bool:
    """Whether a source has snapshots of a later collection; decided by the lists of collections."""
    writes = _complete_writes(spark, table)
    if not writes:
        return False
    listed = _replaced_collections(spark, table, writes)
    return not listed.where((F.col(SOURCE_KEY) == f"of-{source}") & (F.col("collection") > at_us)).isEmpty()


def upsert_snapshots(spark: SparkSession, table: str, fresh: DataFrame, as_of,
                     staging_root: str) -> None:
    """Merge ``fresh`` into the stored snapshot table, rewriting only touched collections.

    Into an empty table fresh snapshots go as they are.  Otherwise they are
    computed once, into a staging folder, and then merged.
    """
    fresh = fresh.select(*SNAPSHOT_KEY, *SNAPSHOT_MEASURES)
    if not _complete_writes(spark, table):
        write_snapshots(stamp_snapshots(fresh, as_of), table)
        return
    new = new_location(staging_root, "snapshots-fresh")
    fresh.write.parquet(new)
    fresh = spark.read.schema(SNAPSHOTS).parquet(new)
    stored = read_snapshots(spark, table, collection_names(fresh, "collection_ts"))
    # A merge join on the snapshot key leaves the rows in order of source and collection.
    write_snapshots(merge_snapshots(stored, fresh, as_of), table, as_they_come=True)


# Events ---------------------------------------------------------------------------

EVENTS = StructType([StructField(n, t) for n, t in zip(EVENT_COLUMNS, [
    StringType(), StringType(), LongType(), LongType(), TimestampType(), TimestampType(), LongType()])])


def replace_events(spark: SparkSession, table: str, source: str, rebuilt: DataFrame,
                   staging_root: str) -> None:
    """Replace every stored event of ``source`` with ``rebuilt``, even if it is empty.

    Other sources' events are untouched.  The rebuild may read the table, so
    it is written to staging first.
    """
    staging = new_location(staging_root, "events-staging")
    rebuilt.filter(F.col("source") == source).select(*EVENT_COLUMNS).write.parquet(staging)
    one = spark.createDataFrame([(source,)], "source string")
    replace_sources(spark.read.schema(EVENTS).parquet(staging), one, table)


def replace_all_events(events: DataFrame, old: DataFrame, table: str) -> None:
    """Replace the events of every source that has new or ``old`` ones."""
    replace_sources(events.select(*EVENT_COLUMNS), old, table)


def write_events(events: DataFrame, table: str) -> None:
    _dynamic_overwrite(events.select(*EVENT_COLUMNS, _source_key()), table)


def read_events(spark: SparkSession, table: str, source: str | None = None) -> DataFrame:
    """Stored events without markers; none where nothing has been stored yet."""
    if not _exists(spark, table):
        return spark.createDataFrame([], EVENTS)
    rows = spark.read.schema(StructType([*EVENTS.fields, StructField(SOURCE_KEY, StringType())])).parquet(table)
    if source is not None:
        rows = rows.where(F.col(SOURCE_KEY) == f"of-{source}")
    return rows.where(F.col("started_at").isNotNull()).select(*EVENT_COLUMNS)


# Versioned tables -----------------------------------------------------------------

def save_version(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Write a small table as a new version, which becomes current once complete; return it read back."""
    last = _folders(spark, f"{table}/version-*/*")[-1:] or ["version-000000"]
    path = f"{table}/version-{int(last[0].split('-')[1]) + 1:06d}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def read_current(spark: SparkSession, table: str, schema: StructType) -> DataFrame | None:
    """The newest complete version of a table, or None before the first."""
    complete = _folders(spark, f"{table}/version-*/_SUCCESS")
    return spark.read.schema(schema).parquet(f"{table}/{complete[-1]}") if complete else None


# CSV ----------------------------------------------------------------------------------

TEXT_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def as_text(report: DataFrame) -> DataFrame:
    """Every column as text: timestamps with microseconds, booleans as true/false,
    NULL as the empty string."""
    cols = []
    for name, dtype in report.dtypes:
        if dtype == "timestamp":
            value = F.date_format(F.col(name), TEXT_TIMESTAMP)
        else:
            value = F.col(name).cast("string")
        cols.append(F.coalesce(value, F.lit("")).alias(name))
    return report.select(*cols)


def export_csv(report: DataFrame, path: str) -> str:
    """Write a report as one UTF-8 CSV file with a header; return the folder.

    Text with commas, quotes or line breaks is quoted with double quotes and
    inner quotes are doubled; NULL and empty text both print empty.  The
    report's order is kept by writing a single partition.
    """
    (report.coalesce(1).write.mode("overwrite")
     .option("header", True).option("encoding", "UTF-8")
     .option("quote", '"').option("escape", '"').option("emptyValue", "")
     .option("nullValue", "").option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an exported CSV back as text columns; an empty field reads as ``""``."""
    from pyspark.sql.types import StringType, StructField, StructType
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    df = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
          .option("multiLine", True).schema(schema).csv(path))
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])
