"""Follow offers one by one as drops land, writing only what changed.

Where merging rewrites the snapshot for every micro-batch, this job remembers each offer's latest date as keyed state and appends
an offer to the table `changes` only when that date moves. Work and writes follow the size of the drops, not that of the
snapshot, which is a view: each offer's greatest date, within retention of its site's greatest drop date.

Two streams run one after the other. The first sets bad landings aside and keeps the rows of good ones; the second has the state. An offer not seen
for longer than the retention period is forgotten there. Seen again, it is only written once more, which changes no snapshot;
nor does a replayed micro-batch.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from jobtide.schema import KEY_COLUMNS, RETENTION_DAYS, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from jobtide.sources import store
from jobtide.streaming.merge import LANDING_SCHEMA, good_landing_rows
from jobtide.udf import ship_by_value

GOOD_SCHEMA = T.StructType([T.StructField("drop_date", T.DateType()), *SNAPSHOT_SCHEMA])
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DAY_MS = 24 * 60 * 60 * 1000


class LatestSighting(StatefulProcessor):
    """Gives an offer whenever it is seen on a later day than ever before. A timer forgets one that stays away for `days`."""

    def __init__(self, days: int):
        self.keep_ms = days * DAY_MS

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.latest = handle.getValueState("latest", "day date, arrived bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        day, arrived = max((row.Fecha, int(row.arrived.timestamp() * 1000)) for row in rows)
        known = self.latest.get() if self.latest.exists() else None
        if known is None:
            self.handle.registerTimer(arrived + self.keep_ms)
        self.latest.update((max(day, known[0]) if known else day, arrived))
        if known is None or known[0] < day:
            yield Row(**dict(zip(KEY_COLUMNS, key, strict=True)), Fecha=day)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        until = self.latest.get()[1] + self.keep_ms
        if until > expiredTimerInfo.getExpiryTimeInMs():  # seen again since the timer was set
            self.handle.registerTimer(until)
        else:
            self.latest.clear()
        return iter(())

    def close(self) -> None:
        pass


def _run(writer, checkpoint: str) -> None:
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def follow_offers(spark: SparkSession, source: str, ws: str, files_per_batch: int = 8, days: int = RETENTION_DAYS) -> DataFrame:
    """Takes in every file that has landed in `source` since the last run, then returns the snapshot.

    Files have the offer_drops layout, each landing wholly inside one.
    """
    def keep_good(batch: DataFrame, batch_id: int) -> None:
        good_landing_rows(batch).select(*GOOD_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{ws}/good/batch={batch_id}")

    ship_by_value()
    landed = spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    _run(landed.writeStream.foreachBatch(keep_good), f"{ws}/_landed")
    if store.exists(spark, f"{ws}/good"):
        previous = spark.conf.get(STATE_STORE)
        spark.conf.set(STATE_STORE, ROCKS_DB)
        try:
            # Time is that of arrival, so no drop is ever too late for the watermark.
            good = spark.readStream.schema(GOOD_SCHEMA).parquet(f"{ws}/good").withColumn("arrived", F.current_timestamp()).withWatermark("arrived", "0 seconds")
            schema = T.StructType([SNAPSHOT_SCHEMA[c] for c in (*KEY_COLUMNS, "Fecha")])
            changed = good.groupBy(*KEY_COLUMNS).transformWithState(LatestSighting(days), schema, "Append", "EventTime")
            _run(changed.writeStream.format("parquet").option("path", f"{ws}/changes"), f"{ws}/_followed")
        finally:
            spark.conf.set(STATE_STORE, previous)
    return snapshot(spark, ws, days)


def changes(spark: SparkSession, ws: str) -> DataFrame:
    """Every offer each time that it was seen on a later day."""
    return store.read_table_or_empty(spark, ws, "changes", SNAPSHOT_SCHEMA).select(*SNAPSHOT_COLUMNS)


def snapshot(spark: SparkSession, ws: str, days: int = RETENTION_DAYS) -> DataFrame:
    """The live offers by all changes so far."""
    marks = store.read_table_or_empty(spark, ws, "good", GOOD_SCHEMA).groupBy("site_id").agg(F.max("drop_date").alias("run_date"))
    latest = changes(spark, ws).groupBy(*KEY_COLUMNS).agg(F.max("Fecha").alias("Fecha"))
    return latest.join(marks, "site_id").filter(F.col("Fecha") >= F.date_sub("run_date", days)).select(*SNAPSHOT_COLUMNS)
