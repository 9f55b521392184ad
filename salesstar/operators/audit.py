"""What arrived too late for the nightly load, and invoices that never arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesstar.functions.expressions import date_id, line_net
from salesstar.sources.tables import usable_lines

NIGHTLY_HOUR = 1
# Invoice numbers are compared with their neighbours in ranges of this many numbers.
RANGE = 1_000_000


def first_run(recorded_at: Column) -> Column:
    """The earliest sale date whose nightly run, early the next morning, already sees the row."""
    return F.date_sub(F.to_date(recorded_at), (F.hour(recorded_at) < NIGHTLY_HOUR).cast("int"))


def _visits_by_day(invoices: DataFrame) -> DataFrame:
    """Per date: visits the nightly run saw, visits it missed, and seen visits with a wrong gap.

    A run for date d knows an earlier visit once its first invoice is in.  So
    every visit also becomes known from some date on, and the latest one known
    on d is a running maximum over at most two rows per client and day.
    """
    client = Window.partitionBy("client_id")
    seen_from = F.greatest("seen", F.date_add("invoice_date", 1))
    nothing = F.lit(None).cast("date")
    visits = (
        invoices.filter(F.col("client_id").isNotNull())
        .groupBy("client_id", "invoice_date")
        .agg(F.min(first_run(F.col("recorded_at"))).alias("seen"))
        .withColumn("previous", F.lag("invoice_date").over(client.orderBy("invoice_date")))
    )
    rows = F.array(
        F.struct(F.col("invoice_date").alias("day"), F.lit(True).alias("visit"), nothing.alias("known")),
        F.struct(seen_from.alias("day"), F.lit(False).alias("visit"), F.col("invoice_date").alias("known")),
    )
    timeline = visits.select("client_id", "invoice_date", "seen", "previous", F.explode(rows).alias("row"))
    timeline = timeline.select("client_id", "invoice_date", "seen", "previous", "row.*")
    loaded = F.col("seen") <= F.col("invoice_date")
    return (
        timeline.withColumn("previous_seen", F.max("known").over(client.orderBy("day")))
        .filter("visit")
        .groupBy("invoice_date")
        .agg(
            F.count_if(loaded).alias("visits_loaded"),
            F.count_if(~loaded).alias("visits_missed"),
            F.count_if(loaded & ~F.col("previous").eqNullSafe(F.col("previous_seen"))).alias("gaps_wrong"),
        )
    )


def _sales_by_day(invoices: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per date: units and net of known products, those the nightly run saw and those it missed."""
    headers = invoices.select(
        F.col("id").alias("invoice_id"), "invoice_date", first_run(F.col("recorded_at")).alias("invoice_seen")
    )
    sold = (
        usable_lines(lines)
        .select(
            F.col("id").alias("line_id"),
            "invoice_id",
            "product_id",
            F.col("quantity").cast("bigint").alias("quantity"),
            line_net(F.col("quantity"), F.col("unit_price"), F.col("discount")).alias("net"),
            first_run(F.col("recorded_at")).alias("line_seen"),
        )
        .join(headers, "invoice_id")
        .dropDuplicates(["invoice_id", "line_id"])
    )
    loaded = F.greatest("invoice_seen", "line_seen") <= F.col("invoice_date")
    sums = [
        F.sum(F.when(part, F.col(c))).alias(f"{c}_{name}")
        for c in ("quantity", "net")
        for name, part in (("loaded", loaded), ("missed", ~loaded))
    ]
    known = products.select(F.col("id").alias("product_id")).distinct()
    per_product = sold.groupBy("invoice_date", "product_id").agg(*sums).join(known, "product_id", "left_semi")
    names = ("quantity_loaded", "quantity_missed", "net_loaded", "net_missed")
    return per_product.groupBy("invoice_date").agg(*[F.sum(c).alias(c) for c in names])


def audit_nightly_loads(invoices: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per sale date, what the nightly run loaded and what it left out or got wrong.

    The run for a date starts at one o'clock the next morning and sees only
    what was recorded before.  ``invoices`` holds one row per id; ``lines`` may
    hold copies.  Dates of which nothing arrived in time still give a row.
    """
    counts = ("visits_loaded", "visits_missed", "gaps_wrong", "quantity_loaded", "quantity_missed")
    return (
        invoices.select("invoice_date")
        .distinct()
        .join(_visits_by_day(invoices), "invoice_date", "left")
        .join(_sales_by_day(invoices, lines, products), "invoice_date", "left")
        .select(
            date_id(F.col("invoice_date")).alias("date_id"),
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
            *[F.coalesce(c, F.lit(0)).cast("decimal(18,2)").alias(c) for c in ("net_loaded", "net_missed")],
        )
    )


def missing_invoice_numbers(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Unbroken runs of numbers that no invoice has, with the lines that name them.

    Numbers run from the smallest to the largest one that an invoice or a line
    holds.  Each number is matched with the invoice before it inside a range of
    ``RANGE`` numbers; only one row per range is looked at in one place.
    """
    present = invoices.select(F.col("id").cast("bigint").alias("number")).distinct()
    named = lines.filter(F.col("invoice_id").isNotNull()).withColumn("number", F.col("invoice_id").cast("bigint"))
    # one number beyond either end closes the first and the last run
    ends = (
        invoices.select(F.col("id").cast("bigint").alias("number"))
        .unionByName(named.select("number"))
        .agg(F.min("number").alias("low"), F.max("number").alias("high"))
        .select(F.explode(F.array(F.col("low") - 1, F.col("high") + 1)).alias("number"))
        .filter("number is not null")
    )
    orphans = (
        named.join(present, "number", "left_anti")
        .dropDuplicates(["number", "id"])
        .groupBy("number")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(line_net(F.col("quantity"), F.col("unit_price"), F.col("discount"))).alias("net"),
        )
    )
    points = (
        present.unionByName(ends)
        .withColumn("invoice", F.col("number"))
        .unionByName(orphans, allowMissingColumns=True)
        .withColumn("range", F.floor(F.col("number") / RANGE))
    )
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = points.groupBy("range").agg(F.max("invoice").alias("last")).select("range", F.max("last").over(earlier).alias("before"))
    own = Window.partitionBy("range").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return (
        points.withColumn("own", F.max("invoice").over(own))
        .join(before, "range")
        .withColumn("previous", F.coalesce("own", "before"))
        .filter("previous is not null")
        # the next invoice, and all lines between the two
        .groupBy("previous")
        .agg(F.max("invoice").alias("next"), F.sum("lines").alias("lines"), F.sum("net").alias("net"))
        .filter("next - previous > 1")
        .select(
            (F.col("previous") + 1).alias("first_number"),
            (F.col("next") - 1).alias("last_number"),
            (F.col("next") - F.col("previous") - 1).alias("numbers"),
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce("net", F.lit(0)).cast("decimal(18,2)").alias("net_amount"),
        )
    )
