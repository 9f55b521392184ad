"""Approximate answers with stated error bounds, and repeatable sampling.

* distinct buying clients per day: HyperLogLog++ (``approx_count_distinct``);
* active clients of any period: one mergeable sketch of each day's clients;
* invoice total percentiles: Greenwald-Khanna (``percentile_approx``);
* heavy-hitter products: per-product counts reduced map-side, which costs
  one row per product and task and is exact, so it meets any error bound;
* audit samples: a keep/drop decision hashed from the seed and the invoice
  id, independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.functions.expressions import date_id, uniform01
from salesstar.operators.sales import invoice_line_totals

SKETCH_BITS = 13  # a standard error of about 1.2 %
QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_distinct_clients_daily(invoices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct clients per invoice date (relative standard deviation ``rsd``)."""
    return (
        invoices.filter(F.col("client_id").isNotNull())
        .groupBy("invoice_date")
        .agg(F.approx_count_distinct("client_id", rsd).alias("n"))
        .select(date_id(F.col("invoice_date")).alias("date_id"), F.col("n").cast("double").alias("clients_estimate"))
    )


def day_sketches(invoices: DataFrame) -> DataFrame:
    """One small summary of the buying clients per invoice date: date_id and sketch."""
    named = invoices.filter(F.col("client_id").isNotNull())
    return named.groupBy(date_id(F.col("invoice_date")).alias("date_id")).agg(
        F.hll_sketch_agg("client_id", SKETCH_BITS).alias("sketch")
    )


def active_clients(sketches: DataFrame, periods: Sequence[int] = (7, 30, 90)) -> DataFrame:
    """Estimated distinct clients of the periods that end with each date, from day summaries alone.

    Merging summaries counts a client once who bought on several dates.  Every
    date from the first to the last summary gets a row per period.
    """
    day = F.to_date(F.col("date_id").cast("string"), "yyyyMMdd")
    known = sketches.select(day.alias("day"), "sketch")
    span = known.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first is not null")
    ends = span.select(F.explode(F.sequence("first", "last")).alias("end"))
    ends = ends.withColumn("days", F.explode(F.array(*map(F.lit, periods))))
    covered = ends.withColumn("day", F.explode(F.expr("sequence(date_sub(end, days - 1), end)")))
    merged = covered.join(known, "day", "left").groupBy("end", "days").agg(F.hll_union_agg("sketch").alias("sketch"))
    estimate = F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double")
    return merged.select(date_id(F.col("end")).alias("date_id"), "days", estimate.alias("clients_estimate"))


def approx_invoice_total_quantiles(lines: DataFrame, invoices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of the net totals of delivered invoices; rank error about 1 / ``accuracy``."""
    delivered = invoices.select(F.col("id").alias("invoice_id"))
    totals = invoice_line_totals(lines).join(delivered, "invoice_id", "left_semi")
    values = totals.agg(
        F.percentile_approx(F.col("line_total").cast("double"), list(QUANTILES), accuracy).alias("v")
    )
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("quantile"), F.col("v").alias("value"))).alias(
            "z"
        )
    ).select(F.col("z.quantile").cast("double").alias("quantile"), F.col("z.value").cast("double").alias("value"))


def heavy_hitter_products(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of usable lines, with their share."""
    per = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = lines.count()
    share = F.col("n") / F.lit(max(total, 1))
    return per.filter(share >= min_share).select("product_id", share.cast("double").alias("share_estimate"))


def sample_invoices_by_month(invoices: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each invoice kept independently with probability ``fraction``, tagged with its month."""
    keep = uniform01(seed, "sample", F.col("id")) < F.lit(fraction)
    return invoices.filter(keep).select(
        "id",
        F.date_format("invoice_date", "yyyy-MM").alias("month"),
        "invoice_date",
        "total_amount",
        "client_id",
        "recorded_at",
    )
