"""Predictive and unsupervised therapy models on Spark MLlib.

Features are built with windows over each patient's own nightly history and
with partial aggregates per device, so the training sets are distributed
DataFrames; MLlib fits on the executors.  Held-out patients are chosen by
the first hex digit of their pseudonym, which is uniform and stable.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnolake.functions.timestamps import utc_date
from somnolake.plans import therapy
from somnolake.plans.events import normalized_type
from somnolake.sources.tables import cut_lineage

HELD_OUT_DIGITS = ("0", "1", "2", "3")
SEED = 7


def held_out(key: str = "patient_key") -> Column:
    return F.substring(F.col(key), 1, 1).isin(*HELD_OUT_DIGITS)


def _nightly(silver: DataFrame, trend: DataFrame | None = None) -> DataFrame:
    """Per patient and UTC night: AHI sum and count (NaN left out) and the night's last 7-night mean."""
    s = silver.withColumn("session_date", utc_date("session_start_utc"))
    ok = ~F.isnan("ahi")
    return s.groupBy("patient_key", "session_date").agg(
        F.sum(F.when(ok, F.col("ahi"))).alias("ahi_sum"),
        F.count(F.when(ok, F.lit(1))).alias("ahi_n"),
        F.max_by("ahi_7night_avg", F.struct("session_start_utc", "device_id", "record_id")).alias("avg7"),
    )


def forecast_examples(silver_with_trend: DataFrame) -> DataFrame:
    """One row per (patient, night d) with history features and the next-7-night target.

    Examples need >= 7 distinct nights up to d and a session in (d, d + 7];
    the target is the mean non-NaN AHI over those next nights.
    """
    n = _nightly(silver_with_trend)
    day = F.unix_date("session_date")
    w = Window.partitionBy("patient_key").orderBy(day)
    upto = w.rangeBetween(Window.unboundedPreceding, 0)
    last14 = w.rangeBetween(-13, 0)
    last3 = w.rangeBetween(-2, 0)
    nxt = w.rangeBetween(1, 7)
    ex = n.select(
        "patient_key",
        "session_date",
        F.col("avg7"),
        F.count(F.lit(1)).over(upto).alias("nights_so_far"),
        (F.sum("ahi_sum").over(upto) / F.sum("ahi_n").over(upto)).alias("mean_all"),
        (F.sum("ahi_sum").over(last14) / F.sum("ahi_n").over(last14)).alias("mean_14"),
        (F.sum("ahi_sum").over(last3) / F.sum("ahi_n").over(last3)).alias("mean_3"),
        (F.sum("ahi_sum").over(nxt) / F.sum("ahi_n").over(nxt)).alias("target"),
        F.count(F.lit(1)).over(nxt).alias("next_nights"),
    )
    return ex.where((F.col("nights_so_far") >= 7) & (F.col("next_nights") >= 1))


def _finite_or(c: Column, fallback: Column) -> Column:
    return F.when(c.isNull() | F.isnan(c), fallback).otherwise(c)


def ahi_forecast(silver_with_trend: DataFrame) -> DataFrame:
    """Predicted mean AHI over the next seven nights for held-out patients' examples.

    A linear model with a robust (Huber) loss on the latest 7-night mean,
    the 3- and 14-night means and the patient's whole-history mean, fitted
    on the other patients only.  A feature that is missing or NaN falls back
    to the whole-history mean, and that one to the training targets' mean,
    so every held-out example gets a prediction.
    """
    ex = forecast_examples(silver_with_trend)
    labelled = ex.where(~held_out() & F.col("target").isNotNull() & ~F.isnan("target"))
    prior = labelled.agg(F.avg("target")).first()[0]
    prior = 0.0 if prior is None else float(prior)
    base = _finite_or(F.col("mean_all"), F.lit(prior))
    feats = {"f_all": base}
    for name, col in (("f_avg7", "avg7"), ("f_mean3", "mean_3"), ("f_mean14", "mean_14")):
        feats[name] = _finite_or(F.col(col), base)
    assembler = VectorAssembler(inputCols=["f_avg7", "f_mean3", "f_mean14", "f_all"], outputCol="features")
    train = assembler.transform(labelled.withColumns(feats))
    model = LinearRegression(featuresCol="features", labelCol="target", loss="huber", regParam=0.0).fit(train)
    test = assembler.transform(ex.where(held_out()).withColumns(feats))
    return model.transform(test).select("patient_key", "session_date", F.col("prediction").alias("predicted_ahi"))


def nonadherence_examples(silver: DataFrame, horizon: int = 30) -> DataFrame:
    """Per patient and date up to the last night: recent use, and good nights among those that follow.

    Nights after the last one count as unused up to the end of the data, so
    that patients who stop therapy are examples too.
    """
    usage = therapy.patient_night_usage(silver)
    daily = therapy.adherence_rolling(usage, to_data_end=True)
    minutes = usage.select("patient_key", F.col("session_date").alias("as_of_date"), "total_minutes")
    d = daily.join(minutes, ["patient_key", "as_of_date"], "left")
    last_night = F.max(F.when(F.col("total_minutes").isNotNull(), F.col("as_of_date")))
    d = d.withColumn("_last_night", last_night.over(Window.partitionBy("patient_key"))).fillna({"total_minutes": 0})
    day = F.unix_date("as_of_date")
    w = Window.partitionBy("patient_key").orderBy(day)
    used = (F.col("total_minutes") >= therapy.COMPLIANT_MINUTES).cast("int")
    d = d.withColumn("_used", used)
    return d.select(
        "patient_key",
        "as_of_date",
        F.col("adherence_ratio").alias("ratio_30"),
        (F.sum("_used").over(w.rangeBetween(-6, 0)) / 7.0).alias("ratio_7"),
        (F.avg("total_minutes").over(w.rangeBetween(-13, 0)) / 60.0).alias("hours_14"),
        (F.count(F.lit(1)).over(w.rangeBetween(Window.unboundedPreceding, 0)) / 30.0).alias("months_on_therapy"),
        F.sum("_used").over(w.rangeBetween(1, horizon)).alias("_next_used"),
        F.count(F.lit(1)).over(w.rangeBetween(1, horizon)).alias("_next_days"),
        "_last_night",
    ).where("as_of_date <= _last_night").drop("_last_night")


NONADHERENCE_FEATURES = ["ratio_30", "ratio_7", "hours_14", "months_on_therapy"]


def _nonadherence_fit(silver: DataFrame, horizon: int, min_nights: int):
    ex = nonadherence_examples(silver, horizon)
    assembler = VectorAssembler(inputCols=NONADHERENCE_FEATURES, outputCol="features")
    labelled = ex.where(F.col("_next_days") == horizon).withColumn(
        "label", (F.col("_next_used") < min_nights).cast("double")
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01).fit(
        assembler.transform(labelled.where(~held_out()))
    )
    return ex, labelled, assembler, model


def nonadherence_holdout_auc(silver: DataFrame, horizon: int = 30, min_nights: int = therapy.ADHERENT_NIGHTS) -> float:
    """Area under the ROC curve of the risk model on held-out patients' labelled dates."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    _, labelled, assembler, model = _nonadherence_fit(silver, horizon, min_nights)
    scored = model.transform(assembler.transform(labelled.where(held_out())))
    return BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)


def nonadherence_risk(silver: DataFrame, horizon: int = 30, min_nights: int = therapy.ADHERENT_NIGHTS) -> DataFrame:
    """Risk that a patient uses >= 4 h on fewer than 70% of the next 30 nights.

    Logistic regression on dates whose full next 30 nights are observed
    (label: fewer than 21 nights of >= 4 h), fitted on patients outside the
    held-out group; every patient is scored at their latest date.
    Columns: patient_key, as_of_date, ratio_30, ratio_7, hours_14,
    risk_score (probability), at_risk (risk_score >= 0.5), held_out.
    """
    ex, _, assembler, model = _nonadherence_fit(silver, horizon, min_nights)
    latest = ex.withColumn(
        "_last", F.max("as_of_date").over(Window.partitionBy("patient_key"))
    ).where(F.col("as_of_date") == F.col("_last"))
    scored = model.transform(assembler.transform(latest))
    risk = vector_to_array("probability")[1]
    return scored.select(
        "patient_key",
        "as_of_date",
        "ratio_30",
        "ratio_7",
        "hours_14",
        risk.alias("risk_score"),
        (risk >= 0.5).alias("at_risk"),
        held_out().alias("held_out"),
    )


EVENT_MIX = ("obstructive_apnea", "central_apnea", "hypopnea", "rera", "desaturation")


def patient_profiles(silver: DataFrame, surviving_events: DataFrame) -> DataFrame:
    """Per patient: usage, AHI, leak, pressure and the share of each respiratory event type."""
    s = silver.groupBy("patient_key").agg(
        F.avg("duration_minutes").alias("mean_minutes"),
        F.avg((F.col("duration_minutes") >= therapy.COMPLIANT_MINUTES).cast("double")).alias("compliant_share"),
        F.avg(F.when(~F.isnan("ahi"), F.col("ahi"))).alias("mean_ahi"),
        F.avg("leak_rate_avg_lpm").alias("mean_leak"),
        F.avg("pressure_avg_cmh2o").alias("mean_pressure"),
        F.count(F.lit(1)).alias("sessions"),
    )
    t = normalized_type()
    e = surviving_events.where(F.col("event_type").isNotNull()).groupBy("patient_key").agg(
        F.count(F.lit(1)).alias("_events"), *[F.count_if(t == k).alias(f"n_{k}") for k in EVENT_MIX]
    )
    e = e.select("patient_key", *[(F.col(f"n_{k}") / F.col("_events")).alias(f"share_{k}") for k in EVENT_MIX])
    prof = cut_lineage(s.join(e, "patient_key", "left"))
    measures = ["mean_minutes", "mean_ahi", "mean_leak", "mean_pressure"]
    cohort = prof.agg(*[F.avg(m).alias(m) for m in measures]).first().asDict()
    return prof.fillna({m: mean for m, mean in cohort.items() if mean is not None}).fillna(0.0)


def phenotype_clusters(silver: DataFrame, surviving_events: DataFrame, k: int = 4) -> DataFrame:
    """K-means phenotypes of standardized patient profiles (k clusters, fixed seed).

    Columns: patient_key, phenotype (cluster id), the profile features, and
    distance to the cluster centre in standardized units.
    """
    prof = patient_profiles(silver, surviving_events)
    feats = ["mean_minutes", "compliant_share", "mean_ahi", "mean_leak", "mean_pressure"] + [
        f"share_{k_}" for k_ in EVENT_MIX
    ]
    assembled = VectorAssembler(inputCols=feats, outputCol="raw", handleInvalid="keep").transform(prof)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(
        assembled
    )
    model = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="phenotype").fit(scaled)
    centres = model.clusterCenters()
    out = model.transform(scaled)
    centre_cols = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(vector_to_array("features"), F.element_at(centre_cols, F.col("phenotype") + 1), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    return out.select("patient_key", F.col("phenotype").cast("int"), *feats, "sessions", dist.alias("distance"))


def leak_anomalies(silver: DataFrame, z_threshold: float = 3.0, min_history: int = 5, min_excess_lpm: float = 5.0) -> DataFrame:
    """Sessions whose mean leak is unusual for their own device's other sessions.

    Leave-one-out mean and standard deviation per device come from one
    partial aggregation (sum, sum of squares, count) and a join back, so no
    window has to hold a device's whole history; a shared serial with a
    large share of all sessions stays balanced.  A session is flagged when
    the device has at least ``min_history`` other sessions with a leak
    value, its leak exceeds their mean by more than ``min_excess_lpm``, and
    the z-score exceeds ``z_threshold``.
    """
    stats = silver.groupBy("device_id").agg(
        F.sum("leak_rate_avg_lpm").alias("_s"),
        F.sum(F.col("leak_rate_avg_lpm") * F.col("leak_rate_avg_lpm")).alias("_ss"),
        F.count("leak_rate_avg_lpm").alias("_n"),
    )
    x = F.col("leak_rate_avg_lpm")
    j = silver.where(x.isNotNull()).join(stats, "device_id")
    n = F.col("_n") - 1
    mean = (F.col("_s") - x) / n
    var = ((F.col("_ss") - x * x) / n) - mean * mean
    sd = F.sqrt(F.greatest(var * n / F.greatest(n - 1, F.lit(1)), F.lit(0.0)))
    z = F.when(sd > 0, (x - mean) / sd)
    return (
        j.withColumns({"device_mean_lpm": mean, "device_sd_lpm": sd, "z_score": z, "history": n})
        .where(
            (F.col("history") >= min_history)
            & (x - F.col("device_mean_lpm") > min_excess_lpm)
            & (F.col("z_score") > z_threshold)
        )
        .select(
            "patient_key",
            "device_id",
            "session_start_utc",
            "mask_type",
            "leak_rate_avg_lpm",
            "device_mean_lpm",
            "device_sd_lpm",
            "z_score",
            F.col("history").cast("bigint").alias("device_sessions_compared"),
        )
    )
