"""Incremental silver: fold late and replayed deliveries in, batch by batch.

Clean rows are kept in a history table partitioned by session day (UTC date
of the parsed start) and arrival batch.  Batches rewrite only the session days
they touch: for those days the dedup winners are decided from the history,
after every batch in the order of their ids, and stored with their plausibility
verdict and the batches between which they count.  So a late implausible replay
removes its key exactly as a full rebuild would, and silver can be read as it
was after any batch.  Because the dedup key (device, start) determines the day,
a day's winners depend only on that day's history: days are decided side by
side, and any number of batches in one go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from somnolake.functions.timestamps import parse_iso_timestamp, utc_date
from somnolake.operators.dedup import scalar_fingerprint
from somnolake.operators.identity import pseudonymize
from somnolake.plans.sessions import SESSION_KEY, dedup_order, parse_session_times, plausible_session
from somnolake.schema import BRONZE_COLUMNS, SILVER_SESSION_COLUMNS
from somnolake.sources.tables import SILVER, Lake, path_has_data

HISTORY = "clean_history"
WINNERS = "session_winners"
DAY = "session_day"
BATCH = "arrival_batch"
NEXT_BATCH = "next_batch"


class SilverUpsert:
    """Maintains silver sessions incrementally in ``lake`` (single writer)."""

    def __init__(self, lake: Lake, salt: str):
        self.lake = lake
        self.salt = salt

    def _history(self) -> str:
        return self.lake.path(SILVER, HISTORY)

    def _winners(self) -> str:
        return self.lake.path(SILVER, WINNERS)

    def _stage(self, clean_rows: DataFrame, batch: Column) -> DataFrame:
        # Silver sessions have no events, so their history needs none.
        return clean_rows.select(*BRONZE_COLUMNS).drop("events").withColumns(
            {DAY: utc_date(parse_iso_timestamp("session_start_utc")), BATCH: batch}
        ).where(F.col(DAY).isNotNull())

    def append_history(self, staged: DataFrame) -> None:
        """Store staged clean rows; each (day, batch) partition is replaced, so reruns are harmless."""
        # Each folder gets one file.  A backlog has many small folders, so the
        # number of partitions is fixed; otherwise AQE would merge them into
        # few tasks that create all files one after the other.
        partitions = int(staged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        (
            staged.repartition(partitions, DAY, BATCH)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DAY, BATCH)
            .format(self.lake.fmt)
            .save(self._history())
        )

    def recompute(self, spark: SparkSession, days: list) -> None:
        """Decide the given session days anew from the history, as they were after every batch."""
        if not days:
            return
        # Reading just the touched day folders keeps file listing proportional
        # to the batches, not to the whole history.
        root = self._history()
        history = (
            spark.read.format(self.lake.fmt)
            .option("basePath", root)
            .load([f"{root}/{DAY}={d}" for d in sorted(days)])
            .withColumn(BATCH, F.col(BATCH).cast("string"))
        )
        winners = winners_after_batches(parse_session_times(history))
        decided = pseudonymize(winners.withColumn("_plausible", plausible_session()), self.salt).select(
            *SILVER_SESSION_COLUMNS, "_plausible", BATCH, NEXT_BATCH, DAY
        )
        (
            decided.hint("rebalance", DAY)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DAY)
            .format(self.lake.fmt)
            .save(self._winners())
        )

    def apply_batches(self, clean_rows: DataFrame, batch: Column) -> list:
        """Fold arrival batches of clean rows in, in the order of their ids; returns the session days rewritten.

        ``batch`` is each row's batch id.  Idempotent: the batches' history
        partitions are overwritten and the touched days are decided from the
        whole history.
        """
        spark = clean_rows.sparkSession
        staged = self._stage(clean_rows, batch)
        self.append_history(staged)
        # Only dates travel to the driver, as a partition filter.
        days = [r[DAY] for r in staged.select(DAY).distinct().collect()]
        self.recompute(spark, days)
        return days

    def apply_batch(self, clean_batch: DataFrame, batch_id: str) -> list:
        """Fold one arrival batch of clean rows in; returns the session days rewritten."""
        return self.apply_batches(clean_batch, F.lit(str(batch_id)))

    def silver(self, spark: SparkSession, through_batch: str | None = None) -> DataFrame:
        """Silver sessions, the plausible dedup winners, now or as they were after ``through_batch``."""
        if not path_has_data(spark, self._winners(), self.lake.fmt):
            return spark.createDataFrame([], _silver_schema(spark))
        w = spark.read.format(self.lake.fmt).load(self._winners())
        if through_batch is None:
            counts = F.col(NEXT_BATCH).isNull()
        else:
            counts = (F.col(BATCH) <= through_batch) & (F.col(NEXT_BATCH).isNull() | (F.col(NEXT_BATCH) > through_batch))
        return w.where(counts & F.col("_plausible")).select(*SILVER_SESSION_COLUMNS)

    def start_stream(self, clean_stream: DataFrame, checkpoint: str, drain: bool = True) -> StreamingQuery:
        """Drive the upsert from a stream of clean rows; each micro-batch is one arrival batch."""

        def fold(batch: DataFrame, epoch_id: int) -> None:
            self.apply_batch(batch, f"epoch-{epoch_id:012d}")

        writer = clean_stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
        if drain:
            writer = writer.trigger(availableNow=True)
        q = writer.start()
        if drain:
            q.awaitTermination()
        return q


def winners_after_batches(parsed: DataFrame) -> DataFrame:
    """The delivery that counts for every session after each batch that touches it.

    Rows rank as in ``dedup_sessions``.  ``next_batch`` is the batch that
    decides the session again; NULL for the delivery that counts now.
    """
    delivered = parsed.drop(BATCH, DAY)
    rank = F.struct(*dedup_order(delivered), scalar_fingerprint(delivered)).alias("rank")
    row = F.struct(*[c for c in parsed.columns if c not in (*SESSION_KEY, BATCH)]).alias("row")
    best = parsed.groupBy(*SESSION_KEY, BATCH).agg(F.max(F.struct(rank, row)).alias("best"))
    in_order = Window.partitionBy(*SESSION_KEY).orderBy(BATCH)
    so_far = {"best": F.max("best").over(in_order), NEXT_BATCH: F.lead(BATCH).over(in_order)}
    return best.withColumns(so_far).select(*SESSION_KEY, BATCH, NEXT_BATCH, "best.row.*")


def _silver_schema(spark: SparkSession):
    from somnolake.plans.sessions import silver_sessions
    from somnolake.schema import DEVICE_SESSION_SCHEMA
    from pyspark.sql import types as T

    empty = spark.createDataFrame(
        [],
        T.StructType(
            list(DEVICE_SESSION_SCHEMA.fields)
            + [T.StructField("_ingested_at_utc", T.TimestampType()), T.StructField("_source_file", T.StringType())]
        ),
    )
    return silver_sessions(empty, "schema-only").schema


def fold_by_landing_day(clean: DataFrame, upsert: SilverUpsert) -> DataFrame:
    """Replay a backlog of clean rows as arrival batches of one UTC landing day each; returns silver after the last."""
    upsert.apply_batches(clean, F.date_format(utc_date("_ingested_at_utc"), "yyyy-MM-dd"))
    return upsert.silver(clean.sparkSession)
