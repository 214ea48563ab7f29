"""Alerts for deep oxygen drops, raised once as device files arrive."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from somnolake.functions.hashing import salted_hash
from somnolake.functions.timestamps import parse_iso_timestamp
from somnolake.operators.dedup import row_digest
from somnolake.operators.quality import is_clean
from somnolake.plans.events import normalized_type
from somnolake.plans.sessions import annotate_sessions
from somnolake.schema import INGESTED_AT
from somnolake.sources.tables import GOLD, Lake
from somnolake.streaming.epochs import EPOCH

ALERTS = (GOLD, "desaturation_alerts")
DEEP_SPO2_PCT = 80.0
#: A drop on its way through the state operator; times are microseconds since 1970 as text, so NULL stays NULL.
DROP = "device_id string, event_id string, event_at string, landed_at string, spo2_min_pct double, patient_key string"


def deep_drops(bronze: DataFrame, salt: str, below_pct: float = DEEP_SPO2_PCT) -> DataFrame:
    """Desaturation events of clean rows whose lowest oxygen is below ``below_pct``."""
    clean = annotate_sessions(bronze).where(is_clean())
    deep = F.filter("events", lambda e: (normalized_type(e["event_type"]) == "desaturation") & (e["spo2_min_pct"] < below_pct))
    drops = clean.select("device_id", salted_hash("patient_id", salt).alias("patient_key"), INGESTED_AT, F.explode(deep).alias("drop"))
    micros = lambda ts: F.unix_micros(ts).cast("string")
    return drops.select(
        "device_id",
        F.col("drop.event_id").alias("event_id"),
        micros(parse_iso_timestamp("drop.event_timestamp_utc")).alias("event_at"),
        micros(F.col(INGESTED_AT)).alias("landed_at"),
        F.col("drop.spo2_min_pct").alias("spo2_min_pct"),
        "patient_key",
    )


def _raise_once(_key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The drop that landed first, unless an earlier batch has raised it; then nothing, whatever arrives."""
    order = ["_landed", "spo2_min_pct", "patient_key"]
    firsts = [f.assign(_landed=f["landed_at"].astype("int64")).sort_values(order).head(1) for f in frames]
    if not state.exists and firsts:
        state.update((True,))
        yield pd.concat(firsts).sort_values(order).head(1).drop(columns=["_landed", "drop"])


def alerts(bronze_stream: DataFrame, salt: str) -> DataFrame:
    """One row for each deep drop, however many deliveries of its session bring it.

    The state remembers every drop that was raised, keyed by device, event id
    and event time, since a device may send a session again weeks later.
    """
    drops = deep_drops(bronze_stream, salt).withColumn("drop", row_digest(["device_id", "event_id", "event_at"]))
    raised = drops.groupBy("drop").applyInPandasWithState(_raise_once, DROP, "raised boolean", "append", GroupStateTimeout.NoTimeout)
    time = lambda column: F.timestamp_micros(F.col(column).cast("long"))
    return raised.select("device_id", "event_id", time("event_at").alias("event_timestamp_utc"), time("landed_at").alias("landed_at_utc"), "spo2_min_pct", "patient_key")


def raise_alerts(bronze_stream: DataFrame, lake: Lake, salt: str) -> None:
    """Append the alerts of all rows that have arrived since the last run, then stop.

    The checkpoint holds what was read and raised, and a repeated batch
    replaces its own partition, so a restart neither loses nor repeats one.
    """
    store = lambda batch, epoch: lake.replace_partitions(batch.withColumn(EPOCH, F.lit(epoch)), *ALERTS, [EPOCH])
    writer = alerts(bronze_stream, salt).writeStream.outputMode("append").foreachBatch(store)
    writer.option("checkpointLocation", lake.checkpoint("desaturation_alerts")).trigger(availableNow=True).start().awaitTermination()
