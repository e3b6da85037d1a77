"""Learned views: sale likelihood of a call attempt, employee behaviour
profiles and a daily quantity forecast.

All fitting runs on Spark: features are aggregates and joins, models come
from ``pyspark.ml`` (logistic regression, k-means) or from SQL aggregate
functions (least-squares slope and intercept), and scoring is a DataFrame
transformation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesales.functions import iso_weekday, utc_date, utc_hour
from telesales.operators.dedup import keep_one_per_key
from telesales.sources.storage import checkpoint_root

# What is known when a call is dialled, and so may be used to score it.
DIAL_TIME_KEYS = ["caller_id", "company", "country", "hour", "weekday"]


def _dial_features(attempts: DataFrame) -> DataFrame:
    needed = attempts.select("attempt_id", "caller_id", "company", "country", "started_at", "outcome")
    once = keep_one_per_key(needed, "attempt_id").where(F.col("outcome").isNotNull())
    return once.select(
        "attempt_id",
        "caller_id",
        "company",
        "country",
        "started_at",
        utc_hour("started_at").alias("hour"),
        iso_weekday(utc_date("started_at")).alias("weekday"),
        (F.col("outcome") == "sale").cast("double").alias("label"),
    )


def _log_odds(sales: F.Column, rows: F.Column, prior: float, weight: float) -> F.Column:
    """Smoothed log-odds of a sale: a key with few attempts leans on the overall rate."""
    hits = sales + F.lit(weight * prior)
    misses = rows - sales + F.lit(weight * (1.0 - prior))
    return F.log(hits / misses)


def predict_call_success(
    attempts: DataFrame,
    cutoff: str = "2026-05-01",
    smoothing: float = 20.0,
    folds: int = 5,
) -> DataFrame:
    """``(attempt_id, p_sale)`` for attempts from ``cutoff`` on, learned from those before.

    Each dial-time key (caller, company, country, hour, weekday) is encoded
    as the smoothed log-odds of a sale among training attempts with that
    key -- for training rows out of fold, from the other ``folds - 1``
    hash folds -- and a logistic regression on those encodings gives the
    probability.
    Durations, outcomes, arrival times and notes of scored attempts are not
    used.
    """
    cut = dt.datetime.fromisoformat(cutoff).replace(tzinfo=dt.timezone.utc)
    cut_micros = int(cut.timestamp() * 1_000_000)
    # Written once for this call: the prior, the key statistics, the
    # regression and the scoring all read the prepared attempts.
    checkpoint_root(attempts.sparkSession)
    known = _dial_features(attempts).checkpoint()
    before = F.unix_micros("started_at") < F.lit(cut_micros)
    train, later = known.where(before), known.where(~before)
    prior = train.agg(F.avg("label")).first()[0]
    if prior is None:
        raise ValueError(f"no labelled attempts before {cutoff} to learn from")

    # Per key value and fold: sales and attempts among training attempts.
    # Small tables (one row per key value and fold), written once: the training
    # rows are encoded out of fold -- from the other folds' attempts, so a
    # row's own outcome never feeds its features -- and the scored rows from
    # all training attempts.
    fold = F.pmod(F.xxhash64("attempt_id"), F.lit(folds))
    train = train.withColumn("_fold", fold)
    stats = {
        key: train.groupBy(key, "_fold").agg(F.sum("label").alias("_s"), F.count(F.lit(1)).alias("_n")).checkpoint()
        for key in DIAL_TIME_KEYS
    }

    def encode(frame: DataFrame, out_of_fold: bool) -> DataFrame:
        out = frame
        for key, per_fold in stats.items():
            total = per_fold.groupBy(key).agg(F.sum("_s").alias("_ts"), F.sum("_n").alias("_tn"))
            if out_of_fold:
                table = per_fold.join(total, key).select(
                    key, "_fold", (F.col("_ts") - F.col("_s")).alias("_ks"), (F.col("_tn") - F.col("_n")).alias("_kn")
                )
                out = out.join(table, [key, "_fold"], "left")
            else:
                out = out.join(total.select(key, F.col("_ts").alias("_ks"), F.col("_tn").alias("_kn")), key, "left")
            enc = _log_odds(F.coalesce("_ks", F.lit(0.0)), F.coalesce("_kn", F.lit(0)), prior, smoothing)
            out = out.withColumn(f"{key}_enc", enc).drop("_ks", "_kn")
        return out

    features = [f"{k}_enc" for k in DIAL_TIME_KEYS]
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    model = Pipeline(
        stages=[assembler, LogisticRegression(labelCol="label", regParam=0.001)]
    ).fit(encode(train, out_of_fold=True))
    scored = model.transform(encode(later, out_of_fold=False))
    return scored.select("attempt_id", vector_to_array("probability")[1].alias("p_sale"))


def employee_profiles(calls: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per employee: call volume, success rate, reach, sale and talk-time figures.

    Volumes (calls made, attempts, companies reached) are long-tailed -- one
    dialler account makes a tenth of all attempts -- so they enter on a log
    scale (``log1p``) and one extreme account does not become a profile of
    its own.  Every employee has a row: those without attempts or without
    calls made have zeros, and ``has_attempts`` and ``has_calls`` are then 0,
    which tells "none" from a rate of zero.
    """
    needed = attempts.select("attempt_id", "caller_id", "company", "outcome", "duration_s")
    per_caller = keep_one_per_key(needed, "attempt_id").groupBy("caller_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.avg(F.col("outcome").isin("sale", "no_sale").cast("double")).alias("reach_rate"),
        F.avg((F.col("outcome") == "sale").cast("double")).alias("sale_rate"),
        F.avg("duration_s").alias("avg_talk_s"),
        F.count_distinct("company").alias("companies"),
    )
    people = keep_one_per_key(calls, "id")
    joined = people.join(per_caller, people["id"] == per_caller["caller_id"], "left")
    rate = F.when(F.col("calls_made") > 0, F.col("calls_successful") / F.col("calls_made"))
    return joined.select(
        "id",
        "area",
        F.log1p(F.greatest(F.coalesce("calls_made", F.lit(0)), F.lit(0))).alias("calls_made"),
        F.coalesce(rate, F.lit(0.0)).alias("success_rate"),
        F.log1p(F.coalesce("attempts", F.lit(0))).alias("attempts"),
        F.coalesce("reach_rate", F.lit(0.0)).alias("reach_rate"),
        F.coalesce("sale_rate", F.lit(0.0)).alias("sale_rate"),
        F.coalesce("avg_talk_s", F.lit(0.0)).alias("avg_talk_s"),
        F.log1p(F.coalesce("companies", F.lit(0))).alias("companies"),
        rate.isNotNull().cast("int").alias("has_calls"),
        F.col("caller_id").isNotNull().cast("int").alias("has_attempts"),
    )


PROFILE_FEATURES = ["calls_made", "success_rate", "attempts", "reach_rate", "sale_rate", "avg_talk_s", "companies"]


def agent_clusters(
    calls: DataFrame, attempts: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 60
) -> DataFrame:
    """Behaviour profiles: k-means on standardised employee figures.

    Returns each employee's figures (volumes on a log scale) with its
    cluster number.  ``max_iter`` leaves room for k-means to converge (it
    takes about 30 iterations on these figures).
    """
    # Written once: scaling, every k-means pass and the scoring read the profiles.
    checkpoint_root(calls.sparkSession)
    profiles = employee_profiles(calls, attempts).checkpoint()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(profiles)
    out = model.transform(profiles)
    return out.select("id", "area", *PROFILE_FEATURES, "has_calls", "has_attempts", F.col("cluster").cast("long").alias("cluster"))


def daily_quantity(facts: DataFrame) -> DataFrame:
    """Quantity per country and UTC day, with 0 for days without sale calls.

    Each country's series runs from its first day with sale calls to the
    last day of the whole log (rows with a call time and a country).
    """
    dated = facts.where(F.col("call_time").isNotNull() & F.col("country").isNotNull())
    sold = dated.groupBy("country", utc_date("call_time").alias("day")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity")
    )
    last_day = sold.agg(F.max("day")).first()[0]
    if last_day is None:
        return sold
    calendar = sold.groupBy("country").agg(F.min("day").alias("first")).select(
        "country", F.explode(F.sequence("first", F.lit(last_day))).alias("day")
    )
    return calendar.join(sold, ["country", "day"], "left").select(
        "country", "day", F.coalesce("quantity", F.lit(0)).alias("quantity")
    )


def _fit(daily: DataFrame, recent_days: int) -> tuple[DataFrame, DataFrame]:
    """Per-country level, recent level, least-squares trend and weekday effects."""
    stats = daily.groupBy("country").agg(
        F.avg("quantity").alias("mean"),
        F.max("day").alias("last_day"),
        F.regr_slope("quantity", "t").alias("slope"),
        F.regr_intercept("quantity", "t").alias("intercept"),
    )
    recent = (
        daily.join(stats.select("country", "last_day"), "country")
        .where(F.col("day") > F.date_sub("last_day", recent_days))
        .groupBy("country")
        .agg(F.avg("quantity").alias("recent"))
    )
    stats = stats.join(recent, "country", "left")
    trend = F.coalesce(F.col("intercept") + F.col("slope") * F.col("t"), F.col("mean"))
    effects = (
        daily.join(stats, "country")
        .groupBy("country", iso_weekday("day").alias("weekday"))
        .agg(F.avg(F.col("quantity") - trend).alias("effect"))
    )
    return stats, effects


_CANDIDATES = ["mean", "recent", "trend"]


def _predict(days: DataFrame, stats: DataFrame, effects: DataFrame) -> DataFrame:
    """Add one prediction column per candidate model to ``(country, day)`` rows."""
    out = days.withColumn("t", F.unix_date("day").cast("double")).withColumn("weekday", iso_weekday("day"))
    out = out.join(stats, "country").join(effects, ["country", "weekday"], "left")
    trend = F.coalesce(F.col("intercept") + F.col("slope") * F.col("t"), F.col("mean"))
    return out.select(
        *days.columns,
        F.col("mean").alias("pred_mean"),
        F.coalesce("recent", "mean").alias("pred_recent"),
        (trend + F.coalesce("effect", F.lit(0.0))).alias("pred_trend"),
    )


def forecast_daily_quantity(
    facts: DataFrame, horizon_days: int = 28, recent_days: int = 56, min_gain: float = 0.05
) -> DataFrame:
    """Daily quantity forecast per country for ``horizon_days`` after its last day.

    Three simple models compete per country: the overall daily mean, the
    mean of the last ``recent_days`` days, and a least-squares trend plus a
    weekday effect.  Each is fitted on the history without its last
    ``horizon_days`` days and scored on those days; the simplest model whose
    mean absolute error no other model beats by ``min_gain`` is refitted on
    the whole history and forecasts.  Everything is a Spark aggregate or join; forecasts are not
    negative.
    """
    # The dense daily series is small (countries x days) and feeds every
    # step below, so it is computed once and checkpointed.
    checkpoint_root(facts.sparkSession)
    daily = daily_quantity(facts).withColumn("t", F.unix_date("day").cast("double")).checkpoint()
    ends = daily.groupBy("country").agg(F.max("day").alias("end"))
    dated = daily.join(ends, "country")
    early = dated.where(F.col("day") <= F.date_sub("end", horizon_days)).drop("end")
    held_out = dated.where(F.col("day") > F.date_sub("end", horizon_days)).select("country", "day", "quantity")
    stats, effects = _fit(early, recent_days)
    scored = _predict(held_out, stats, effects).groupBy("country").agg(
        *[F.avg(F.abs(F.col("quantity") - F.col(f"pred_{c}"))).alias(f"mae_{c}") for c in _CANDIDATES]
    )
    # A more complex model must beat the simpler ones by ``margin`` to be
    # chosen, so noise in a flat series does not pick a trend.
    margin = F.lit(1.0 - min_gain)
    simple = F.when(F.col("mae_recent") < F.col("mae_mean") * margin, "recent").otherwise("mean")
    simple_mae = F.least("mae_mean", "mae_recent")
    best = F.when(F.col("mae_trend") < simple_mae * margin, "trend").otherwise(simple)
    choice = scored.select("country", F.coalesce(best, F.lit("mean")).alias("model"))

    stats, effects = _fit(daily, recent_days)
    future = stats.select(
        "country",
        F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon_days))).alias("day"),
    )
    predicted = _predict(future, stats, effects).join(choice, "country", "left")
    value = (
        F.when(F.col("model") == "recent", F.col("pred_recent"))
        .when(F.col("model") == "trend", F.col("pred_trend"))
        .otherwise(F.col("pred_mean"))
    )
    return predicted.select(
        "country", "day", F.greatest(value, F.lit(0.0)).alias("forecast_quantity"), F.coalesce("model", F.lit("mean")).alias("model")
    )
