"""What held when: list prices in force at a sale, and how long clients stay away after a visit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesstar.functions.expressions import age_band, as_date
from salesstar.operators import sales


def month_end_prices(sold: DataFrame) -> DataFrame:
    """A catalog extract for the end of each month: the price of each product's last line of that month.

    ``sold`` has line_id, product_id, invoice_date and unit_price.
    """
    return sold.groupBy("product_id", F.last_day("invoice_date").alias("extract_date")).agg(
        F.max_by("unit_price", "line_id").alias("list_price")
    )


def price_periods(extracts: DataFrame) -> DataFrame:
    """product_id, valid_from, valid_to and list_price from successive extracts.

    A period starts when an extract lists a product for the first time or at
    another price than its latest one.  A product that an extract leaves out
    keeps its price.  The last period has no end.
    """
    by_product = Window.partitionBy("product_id").orderBy("extract_date")
    before = F.lag("list_price").over(by_product)
    changes = extracts.withColumn("before", before).filter(F.col("before").isNull() | (F.col("before") != F.col("list_price")))
    return changes.select(
        "product_id",
        F.col("extract_date").alias("valid_from"),
        F.date_sub(F.lead("extract_date").over(by_product), 1).alias("valid_to"),
        "list_price",
    )


def sales_at_list_price(periods: DataFrame, sold: DataFrame) -> DataFrame:
    """``periods`` with the lines and units sold in each, and by how much they were sold below the list price.

    Sales are added up per product and date first, so a product on very many
    lines has one row per date.  Those rows and the period starts are then
    sorted together, and each takes the latest start: an as-of join without
    comparing every sale with every period.  Sales before a product's first
    period count nowhere.
    """
    daily = sold.groupBy("product_id", F.col("invoice_date").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(28,2)").alias("paid"),
    )
    starts = periods.select("product_id", F.col("valid_from").alias("day"), F.col("valid_from").alias("starts"))
    # on its first day a period's start sorts before the sales of that day
    latest = F.last("starts", ignorenulls=True).over(Window.partitionBy("product_id").orderBy("day", F.col("starts").isNull()))
    placed = starts.unionByName(daily, allowMissingColumns=True).withColumn("valid_from", latest)
    sums = placed.filter("valid_from is not null").groupBy("product_id", "valid_from")
    sums = sums.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("lines", "units", "paid")])
    below = F.col("units").cast("decimal(18,0)") * F.col("list_price") - F.col("paid")
    return periods.join(sums, ["product_id", "valid_from"]).select(
        "product_id",
        "valid_from",
        "valid_to",
        "list_price",
        "lines",
        F.col("units").cast("bigint").alias("quantity_sold"),
        below.cast("decimal(18,2)").alias("below_list"),
    )


def client_return_curve(invoices: DataFrame, clients: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Chance that a client of an age band is back within n days of a visit.

    A visit without a later one says only that the client stayed away until
    the last date of the data.  It counts as at risk until then (the
    product-limit estimate), instead of as a client who never returned.
    """
    band = age_band(F.col("birth_date"), F.lit(as_date(as_of))).alias("age_band")
    bands = clients.select(F.col("id").alias("client_id"), band).dropDuplicates(["client_id"])
    end = invoices.agg(F.max("invoice_date").alias("end"))
    by_client = Window.partitionBy("client_id").orderBy("invoice_date")
    cases = sales.visit_dates(invoices).withColumn("next", F.lead("invoice_date").over(by_client)).crossJoin(F.broadcast(end))
    cases = cases.withColumn("days", F.datediff(F.coalesce("next", "end"), "invoice_date"))
    # one row per band and number of days: a calendar's worth, however many visits there are
    ended = (
        cases.join(bands, "client_id")
        .groupBy("age_band", "days")
        .agg(F.count(F.lit(1)).alias("cases"), F.count("next").alias("returns"))
    )
    longest_first = Window.partitionBy("age_band").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("age_band").orderBy("days")
    at_risk = ended.withColumn("at_risk", F.sum("cases").over(longest_first)).filter("returns > 0")
    away = F.product(1 - F.col("returns") / F.col("at_risk")).over(shortest_first)
    return at_risk.select("age_band", "days", "at_risk", "returns", (1 - away).alias("return_chance"))
