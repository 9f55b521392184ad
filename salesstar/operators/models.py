"""Learned predictions over the sales history: visit gaps, demand, returns and segments.

Features are DataFrame aggregates; training uses Spark ML, so fitting is
distributed like the rest of the job.  Every model sees only data dated
before its cut-off.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesstar.functions.expressions import as_date, date_id
from salesstar.operators.analytics import client_rfm
from salesstar.operators.sales import visit_dates, visit_gaps


# ------------------------------------------------------------ next visit gap
def next_visit_gap_model(invoices: DataFrame, cutoff: dt.date | str, prior_weight: float = 3.0) -> DataFrame:
    """Predicted days from each client's last visit before ``cutoff`` to their next one.

    Training labels are the gaps between consecutive visit dates before the
    cut-off.  Each client's expected gap is its mean label shrunk toward the
    median label of all clients (an empirical-Bayes estimate weighted by
    ``prior_weight`` pseudo-visits).  The next visit cannot fall before the
    cut-off, so the prediction adds the expected gap to the time already
    elapsed since the client's last visit, and never falls below either.
    """
    cut = F.lit(as_date(cutoff))
    before = invoices.filter(F.col("invoice_date") < cut)
    gaps = visit_gaps(before)
    labelled = gaps.filter(F.col("days_since_last_purchase").isNotNull())
    median = labelled.agg(F.percentile_approx("days_since_last_purchase", 0.5, 10000)).first()[0] or 1
    per = gaps.groupBy("client_id").agg(
        F.max("invoice_date").alias("last_date"),
        F.count("days_since_last_purchase").alias("n"),
        F.sum("days_since_last_purchase").alias("s"),
    )
    shrunk = (F.coalesce(F.col("s"), F.lit(0)) + F.lit(prior_weight * median)) / (F.col("n") + F.lit(prior_weight))
    elapsed = F.datediff(cut, F.col("last_date"))
    predicted = F.greatest(shrunk, elapsed + shrunk * 0.5, F.lit(1.0))
    return per.select("client_id", predicted.cast("double").alias("predicted_days"))


# ------------------------------------------------------------ product demand
def product_demand_forecast(
    daily: DataFrame,
    train_end: dt.date | str,
    horizon_end: dt.date | str,
    min_dates: int = 30,
    weeks: int = 8,
) -> DataFrame:
    """Daily unit forecasts per product from ``train_end`` to ``horizon_end`` inclusive.

    ``daily`` holds (product_id, invoice_date, quantity_sold) with sale days
    only.  For each product with sales on at least ``min_dates`` training
    dates, the forecast for a day is the median of that weekday's units over
    the last ``weeks`` training weeks, days without sales counting as zero:
    a weekday-aware, absolute-error-minimising level.
    """
    start = as_date(train_end)
    end = as_date(horizon_end)
    train = daily.filter(F.col("invoice_date") < F.lit(start))
    eligible = (
        train.groupBy("product_id")
        .agg(F.countDistinct("invoice_date").alias("d"))
        .filter(F.col("d") >= min_dates)
        .select("product_id")
    )
    window_start = start - dt.timedelta(days=7 * weeks)
    recent_days = F.explode(F.sequence(F.lit(window_start), F.lit(start - dt.timedelta(days=1)))).alias("invoice_date")
    grid = eligible.select("product_id", recent_days)
    recent = train.filter(F.col("invoice_date") >= F.lit(window_start)).select("product_id", "invoice_date", "quantity_sold")
    filled = grid.join(recent, ["product_id", "invoice_date"], "left").select(
        "product_id",
        F.dayofweek("invoice_date").alias("dow"),
        F.coalesce(F.col("quantity_sold"), F.lit(0)).cast("double").alias("q"),
    )
    level = filled.groupBy("product_id", "dow").agg(F.percentile("q", 0.5).alias("forecast"))
    horizon = eligible.select("product_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("d"))
    return horizon.withColumn("dow", F.dayofweek("d")).join(level, ["product_id", "dow"], "left").select(
        "product_id",
        date_id(F.col("d")).alias("date_id"),
        F.greatest(F.coalesce(F.col("forecast"), F.lit(0.0)), F.lit(0.0)).cast("double").alias("forecast"),
    )


# ----------------------------------------------------------- client return
def _client_features(invoices: DataFrame, sl: DataFrame, before: dt.date) -> DataFrame:
    as_of = before - dt.timedelta(days=1)
    cut = F.lit(before)
    rfm = client_rfm(invoices.filter(F.col("invoice_date") < cut), sl.filter(F.col("invoice_date") < cut), as_of)
    visits = (
        visit_dates(invoices.filter(F.col("invoice_date") < cut))
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("visit_days"),
            F.datediff(F.lit(as_of), F.min("invoice_date")).alias("tenure"),
            F.count_if(F.col("invoice_date") >= F.lit(before - dt.timedelta(days=91))).alias("recent_days"),
        )
    )
    return rfm.join(visits, "client_id").select(
        "client_id",
        F.log1p(F.col("recency_days").cast("double")).alias("f_recency"),
        F.log1p(F.col("frequency").cast("double")).alias("f_frequency"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("f_monetary"),
        F.log1p(F.col("visit_days").cast("double")).alias("f_visits"),
        F.log1p(F.col("tenure").cast("double")).alias("f_tenure"),
        F.log1p(F.col("recent_days").cast("double")).alias("f_recent"),
    )


FEATURES = ["f_recency", "f_frequency", "f_monetary", "f_visits", "f_tenure", "f_recent"]


def _quarter_clients(invoices: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return (
        invoices.filter(F.col("client_id").isNotNull() & F.col("invoice_date").between(F.lit(start), F.lit(end)))
        .select("client_id")
        .distinct()
    )


def client_return_model(
    invoices: DataFrame,
    sl: DataFrame,
    score_start: dt.date | str,
    score_end: dt.date | str,
) -> DataFrame:
    """Probability that each client active in [score_start, score_end] buys in the next equal period.

    A logistic regression is trained on the same question asked one period
    earlier (the period before ``score_start``, labelled by the scoring
    period itself), so no label from the future of the scoring period is
    used.  Features are log recency, frequency, spend, visit days, tenure and
    recent visit days, standardised.
    """
    s0, s1 = as_date(score_start), as_date(score_end)
    length = s1 - s0
    t0 = s0 - (length + dt.timedelta(days=1))
    t1 = s0 - dt.timedelta(days=1)
    train_clients = _quarter_clients(invoices, t0, t1)
    returned = _quarter_clients(invoices, s0, s1).withColumn("label", F.lit(1.0))
    train = (
        _client_features(invoices, sl, s0)
        .join(train_clients, "client_id", "left_semi")
        .join(returned, "client_id", "left")
        .fillna({"label": 0.0})
        .checkpoint()  # fitting reads it in every pass
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(
        _client_features(invoices, sl, s1 + dt.timedelta(days=1)).join(_quarter_clients(invoices, s0, s1), "client_id", "left_semi")
    )
    return scored.select("client_id", vector_to_array("probability")[1].cast("double").alias("return_probability"))


# ------------------------------------------------------------ client segments
def client_segments(invoices: DataFrame, sl: DataFrame, as_of: dt.date | str, k: int = 4, seed: int = 42) -> DataFrame:
    """K-means segments over standardised log recency, frequency and spend of buying clients.

    Segments are renumbered 1..k by mean spend, highest first, so the labels
    mean the same thing from run to run.
    """
    rfm = client_rfm(invoices, sl, as_of).select(
        "*",
        F.log1p(F.col("recency_days").cast("double")).alias("f_recency"),
        F.log1p(F.col("frequency").cast("double")).alias("f_frequency"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("f_monetary"),
    ).checkpoint()  # fitting reads it in every pass
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["f_recency", "f_frequency", "f_monetary"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    clustered = pipeline.fit(rfm).transform(rfm)
    order = clustered.groupBy("cluster").agg(F.avg(F.col("monetary").cast("double")).alias("m"))
    ranks = order.select("cluster", F.row_number().over(Window.orderBy(F.col("m").desc(), "cluster")).alias("segment"))
    return clustered.join(F.broadcast(ranks), "cluster").select(
        "client_id", "recency_days", "frequency", "monetary", F.col("segment").cast("int").alias("segment")
    )
