"""Repeatable sample source data, generated in parallel.

Each table is a projection over ``spark.range``; every random value is a
hash draw from (seed, column tag, row id), so the same parameters give the
same rows at any partition count and a second run simply replaces the
first.  Ids run from 1 to n.  Lookups (name list, list prices, invoice
dates) are joins, and invoice totals are filled from their lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesstar.functions.expressions import as_date, draw
from salesstar.operators.sales import invoice_totals

# The three sample bundles.
COMBO_NAMES = ("Combo 1", "Combo 2", "Combo 3")
DEFAULT_SIZES = {"products": 50, "clients": 50, "invoices": 50, "lines": 200}


def generate_products(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """Products 1..n named 'Product <id>', list price 1.00 to 101.00."""
    ids = spark.range(1, n + 1).select(F.col("id").cast("bigint").alias("id"))
    price = ((F.lit(100) + draw(10001, seed, "price", F.col("id"))).cast("decimal(12,0)") / 100).cast("decimal(6,2)")
    return ids.select("id", F.concat(F.lit("Product "), F.col("id").cast("string")).alias("name"), price.alias("price"))


def generate_clients(spark: SparkSession, names: DataFrame, n: int, as_of: dt.date | str, seed: int) -> DataFrame:
    """Clients 1..n with a name drawn from ``names``, a derived email, a sex and a birth date.

    The name list is small and fixed; it is numbered once and broadcast.
    The email is the lower-cased name without blanks, then the id, then
    '@example.com'.  Birth dates lie 3,650 to 40,149 days before ``as_of``.
    """
    pool = names.select("name").distinct()
    size = pool.count()
    if size == 0:
        raise ValueError("the name list is empty")
    numbered = pool.select("name", (F.row_number().over(Window.orderBy("name")) - 1).alias("_slot"))
    ids = spark.range(1, n + 1).select(F.col("id").cast("bigint").alias("id"))
    picked = ids.withColumn("_slot", draw(size, seed, "name", F.col("id"))).join(F.broadcast(numbered), "_slot")
    email = F.concat(F.replace(F.lower(F.col("name")), F.lit(" "), F.lit("")), F.col("id").cast("string"), F.lit("@example.com"))
    sex = F.elt((draw(2, seed, "sex", F.col("id")) + 1).cast("int"), F.lit("M"), F.lit("F"))
    birth = F.date_sub(F.lit(as_date(as_of)), (F.lit(3650) + draw(36500, seed, "birth", F.col("id"))).cast("int"))
    return picked.select("id", email.alias("email"), "name", sex.alias("sex"), birth.alias("birth_date"))


def generate_invoices(spark: SparkSession, n: int, clients: int, as_of: dt.date | str, seed: int) -> DataFrame:
    """Invoices 1..n dated 0 to 29 days before ``as_of``, a uniform client and a zero total."""
    ids = spark.range(1, n + 1).select(F.col("id").cast("bigint").alias("id"))
    day = F.date_sub(F.lit(as_date(as_of)), draw(30, seed, "invoice_date", F.col("id")).cast("int"))
    seconds = draw(86400, seed, "recorded_at", F.col("id"))
    return ids.select(
        "id",
        day.alias("invoice_date"),
        F.lit(0).cast("decimal(9,2)").alias("total_amount"),
        (F.lit(1) + draw(clients, seed, "client", F.col("id"))).cast("bigint").alias("client_id"),
        F.timestamp_seconds(F.unix_timestamp(day.cast("timestamp")) + seconds).alias("recorded_at"),
    )


def generate_invoice_lines(
    spark: SparkSession, n: int, products: DataFrame, invoices: DataFrame, seed: int
) -> DataFrame:
    """Lines 1..n on a uniform invoice and product, at the list price, discount 0.00-5.00, quantity 1-5."""
    n_products = products.count()
    n_invoices = invoices.count()
    ids = spark.range(1, n + 1).select(F.col("id").cast("bigint").alias("id"))
    drawn = ids.select(
        "id",
        (F.lit(1) + draw(n_invoices, seed, "line_invoice", F.col("id"))).cast("bigint").alias("invoice_id"),
        (F.lit(1) + draw(n_products, seed, "line_product", F.col("id"))).cast("bigint").alias("product_id"),
        (draw(501, seed, "discount", F.col("id")).cast("decimal(12,0)") / 100).cast("decimal(4,2)").alias("discount"),
        (F.lit(1) + draw(5, seed, "quantity", F.col("id"))).cast("int").alias("quantity"),
    )
    prices = products.select(F.col("id").alias("product_id"), F.col("price").cast("decimal(9,2)").alias("unit_price"))
    arrival = invoices.select(F.col("id").alias("invoice_id"), "recorded_at")
    return (
        drawn.join(prices, "product_id", "left")
        .join(arrival, "invoice_id", "left")
        .select(
            "id",
            "unit_price",
            "discount",
            "quantity",
            "product_id",
            "invoice_id",
            (F.col("recorded_at") - F.expr("INTERVAL 1 MINUTE")).alias("recorded_at"),
        )
    )


def generate_combos(spark: SparkSession, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Three bundles, and each product in one of them by thirds of the id range.

    Bundle 1 takes ids with 3 i <= n, bundle 2 those with 3 i <= 2 n, bundle 3 the rest.
    """
    combo = spark.createDataFrame([(i + 1, name) for i, name in enumerate(COMBO_NAMES)], "id bigint, name string")
    n = products.count()
    i = F.col("id")
    third = F.when(i * 3 <= n, 1).when(i * 3 <= 2 * n, 2).otherwise(3).cast("bigint")
    return combo, products.select(i.alias("product_id"), third.alias("combo_id"))


def generate_sources(
    spark: SparkSession,
    names: DataFrame,
    products: int = 50,
    clients: int = 50,
    invoices: int = 50,
    lines: int = 200,
    as_of: dt.date | str = dt.date(2026, 7, 1),
    seed: int = 42,
) -> dict[str, DataFrame]:
    """All six source tables, consistent with each other, invoice totals filled from lines."""
    product = generate_products(spark, products, seed)
    client = generate_clients(spark, names, clients, as_of, seed)
    invoice = generate_invoices(spark, invoices, clients, as_of, seed)
    line = generate_invoice_lines(spark, lines, product, invoice, seed)
    combo, combo_product = generate_combos(spark, product)
    return {
        "product": product,
        "client": client,
        "invoice": invoice_totals(invoice, line),
        "invoice_line": line,
        "combo": combo,
        "combo_product": combo_product,
    }


def write_sources(tables: dict[str, DataFrame], folder: str) -> None:
    """Write each table as ``<folder>/<table>.parquet``, replacing an earlier run."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{name}.parquet")
