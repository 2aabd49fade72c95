"""Versioned snapshot store and the append-only run ledger.

A snapshot version is a Parquet directory `<root>/snapshot/v_<run_date>_<seq>`; Spark's
committer writes `_SUCCESS` last, and only versions holding it count, so a reader never sees
half a version and a writer never overwrites the version it read. Other tables that are written
anew as a whole, such as the quarantine list, are kept the same way. The ledger is a Parquet
folder that only grows; a stage is recorded after its output is complete.

Snapshots can be kept in buckets of the offer key, `..._b<buckets>`. Merging a batch into such a version
shuffles the batch alone, never the stored offers. To all other readers it is a version like any.
"""

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide.schema import KEY_COLUMNS, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA

_VERSION = re.compile(r"^v_(\d{4}-\d{2}-\d{2})_(\d{4,})(?:_b(\d+))?$")

# Every version is a whole snapshot, so what is kept and written is mostly these files.
COMPRESSION = "zstd"

# A snapshot version in buckets also stores this hash of the offer key, which says where each offer lies.
OFFER_HASH = "offer_hash"

# Merge entries also name the version they made and its row counts; other stages leave them NULL.
LEDGER_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("stage", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("version", T.StringType()),
    T.StructField("base_rows", T.LongType()),
    T.StructField("batch_rows", T.LongType()),
    T.StructField("output_rows", T.LongType()),
])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def complete_versions(spark: SparkSession, root: str, table: str = "snapshot"):
    """(run_date, seq, path) of every complete version, oldest first."""
    fs, base, jvm = _fs(spark, f"{root}/{table}")
    if not fs.exists(base):
        return []
    out = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append((dt.date.fromisoformat(m.group(1)), int(m.group(2)), status.getPath().toString()))
    return sorted(out)


def newest_version(spark: SparkSession, root: str, table: str = "snapshot"):
    versions = complete_versions(spark, root, table)
    return versions[-1] if versions else None


def read_version(spark: SparkSession, path: str | None) -> DataFrame:
    """The snapshot version at `path`; without one, an empty table with the declared schema."""
    return spark.createDataFrame([], SNAPSHOT_SCHEMA) if path is None else spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete snapshot version, or an empty table with the declared schema."""
    newest = newest_version(spark, root)
    return read_version(spark, newest and newest[2])


def bucket_count(path: str | None) -> int | None:
    """In how many buckets the version at `path` is kept; None for a plain one."""
    match = path and _VERSION.match(path.rsplit("/", 1)[-1])
    return int(match.group(3)) if match and match.group(3) else None


def write_version(rows: DataFrame, root: str, run_date, table: str, buckets: int | None = None) -> str:
    """Write `rows` as a new version of `table` stamped `run_date`; returns its path."""
    day = dt.date.fromisoformat(str(run_date))
    spark = rows.sparkSession
    fs, base, _ = _fs(spark, f"{root}/{table}")
    names = [_VERSION.match(st.getPath().getName()) for st in fs.listStatus(base)] if fs.exists(base) else []
    # Incomplete versions of a stopped run keep their number, so nothing is written over.
    seq = 1 + max((int(m.group(2)) for m in names if m and m.group(1) == day.isoformat()), default=0)
    path = f"{root}/{table}/v_{day.isoformat()}_{seq:04d}" + (f"_b{buckets}" if buckets else "")
    if not buckets:
        rows.write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)
        return path
    # Only tables can have buckets. This one is forgotten once its files are written.
    name = _table_name()
    rows.write.format("parquet").option("compression", COMPRESSION).option("path", path).bucketBy(buckets, OFFER_HASH).saveAsTable(name)
    spark.sql(f"DROP TABLE {name}")
    return path


def _table_name() -> str:
    return f"jobtide_{uuid.uuid4().hex}"


def write_snapshot(offers: DataFrame, root: str, run_date, buckets: int | None = None) -> str:
    """Write `offers` as a new snapshot version stamped `run_date`, in buckets if told so; returns its path."""
    hashed = offers if OFFER_HASH in offers.columns else offers.withColumn(OFFER_HASH, F.xxhash64(*KEY_COLUMNS))
    return write_version(hashed.select(*([OFFER_HASH] if buckets else []), *SNAPSHOT_COLUMNS), root, run_date, "snapshot", buckets)


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """A snapshot version in buckets, with OFFER_HASH, such that Spark knows where each offer lies."""
    name = _table_name()
    columns = ", ".join([f"{OFFER_HASH} bigint", *(f"{f.name} {f.dataType.simpleString()}" for f in SNAPSHOT_SCHEMA)])
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({OFFER_HASH}) INTO {bucket_count(path)} BUCKETS LOCATION '{path}'")
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table_or_empty(spark, root, "ledger", LEDGER_SCHEMA)


def append_ledger(entries: DataFrame, root: str) -> None:
    """Append (site_id, stage, run_date, status) rows, stamped with the current time.

    Entries are few, so they are written as one file: all of a run's entries appear at once.
    """
    known = entries.withColumns({f.name: F.lit(None) for f in LEDGER_SCHEMA if f.name not in entries.columns})
    rows = known.withColumn("recorded_at", F.localtimestamp())
    (rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA])
     .coalesce(1).write.mode("append").parquet(f"{root}/ledger"))


def read_table_or_empty(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """A table of the workspace, empty before its first write; other errors are the caller's to see."""
    if not exists(spark, f"{root}/{name}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{name}")
