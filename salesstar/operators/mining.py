"""Market-basket mining: product pairs, frequent product sets and association rules.

A basket is the set of distinct products on one invoice (bounded by the
lines an invoice can hold).  Pair counting prunes by the a-priori rule
first: a pair can only reach ``min_invoices`` if both of its products do, so
only frequent products are paired inside each basket.  Frequent sets of any
size and the rules derived from them come from Spark ML's parallel
FP-growth.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.sources import tables

BROADCAST_PRODUCTS = 1_000_000  # ids, 8 bytes each


def basket_items(sl: DataFrame) -> DataFrame:
    """Distinct (invoice_id, product_id) of sales lines."""
    return sl.select("invoice_id", "product_id").distinct()


def product_pair_counts(sl: DataFrame, min_invoices: int = 10) -> DataFrame:
    """Unordered pairs of different products held together by at least ``min_invoices`` invoices."""
    items = basket_items(sl).checkpoint()
    frequent = (
        items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_invoices).select("product_id")
    ).checkpoint()
    # broadcast, a product on very many invoices needs no shuffle of its own
    small = frequent.count() <= BROADCAST_PRODUCTS
    kept = items.join(F.broadcast(frequent) if small else frequent, "product_id", "left_semi")
    tasks = items.count() // tables.LINES_PER_TASK
    if tasks > 1:  # a task sorts its items twice and counts their pairs
        kept = kept.repartition(tasks, "invoice_id")
    a = kept.select("invoice_id", F.col("product_id").alias("product_a"))
    b = kept.select("invoice_id", F.col("product_id").alias("product_b"))
    return (
        a.join(b, "invoice_id")
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("invoices"))
        .filter(F.col("invoices") >= min_invoices)
        .select("product_a", "product_b", F.col("invoices").cast("bigint").alias("invoices"))
    )


def baskets(sl: DataFrame) -> DataFrame:
    """One row per invoice with at least one sales line: its set of product ids."""
    return basket_items(sl).groupBy("invoice_id").agg(F.collect_set("product_id").alias("items"))


def _fit(sl: DataFrame, min_support: float, min_confidence: float = 0.0):
    b = baskets(sl).checkpoint()
    n = b.count()
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(b)
    return model, n


def frequent_product_sets(sl: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Every product set contained in at least ``min_support`` of the baskets, with its support."""
    model, n = _fit(sl, min_support)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("invoices"),
        (F.col("freq") / F.lit(max(n, 1))).cast("double").alias("support"),
    )


def product_association_rules(sl: DataFrame, min_support: float = 0.005, min_confidence: float = 0.2) -> DataFrame:
    """Rules antecedent => consequent from the frequent sets, with confidence and lift."""
    model, n = _fit(sl, min_support, min_confidence)
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq"))
    rules = model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "confidence",
        "lift",
    )
    with_set = rules.withColumn("items", F.array_sort(F.array_union("antecedent", F.array("consequent"))))
    return with_set.join(sets, "items").select(
        "antecedent",
        F.col("consequent").cast("bigint").alias("consequent"),
        F.col("freq").cast("bigint").alias("invoices"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("lift").cast("double").alias("lift"),
    )
