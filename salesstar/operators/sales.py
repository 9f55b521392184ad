"""The three sales measures behind the star schema, written as DataFrame plans.

* visit gaps: days since a client's previous purchase date;
* daily product sales: units, net, discount and mean line price per day;
* client-product units over all history;
plus invoice totals recomputed from their lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesstar.functions.expressions import as_date, cents, date_id, line_net, mean_cents_rounded, money
from salesstar.operators.merge import update_from_join
from salesstar.sources.tables import matching, sales_lines, usable_lines


def visit_dates(invoices: DataFrame) -> DataFrame:
    """Distinct (client_id, invoice_date) of invoices that name a client.

    Same-day invoices are one visit and invoices without lines count.
    """
    return invoices.filter(F.col("client_id").isNotNull()).select("client_id", "invoice_date").distinct()


def visit_gaps(invoices: DataFrame, tasks: int = 1) -> DataFrame:
    """Every visit with the days since the client's previous visit date.

    The window is partitioned by client over *distinct* visit dates, so a
    client's partition holds at most one row per calendar day however many
    invoices the client has.  Columns: client_id, date_id, invoice_date,
    days_since_last_purchase (null on a client's first date).

    Dates compress so well that Spark, which sizes tasks by bytes, puts
    millions into one; give the number of ``tasks`` for a large extract.
    """
    w = Window.partitionBy("client_id").orderBy("invoice_date")
    dates = visit_dates(invoices)
    if tasks > 1:
        dates = visit_dates(invoices.repartition(tasks, "client_id", "invoice_date")).repartition(tasks, "client_id")
    return dates.select(
        "client_id",
        date_id(F.col("invoice_date")).alias("date_id"),
        "invoice_date",
        F.datediff("invoice_date", F.lag("invoice_date").over(w)).cast("int").alias("days_since_last_purchase"),
    )


def visit_gaps_for_day(invoices: DataFrame, day: dt.date | str) -> DataFrame:
    """Visits of one day: an as-of lookup of each visitor's latest earlier date.

    Only the day's visitors are looked up: they are sent to the invoices, so
    that history is not shuffled, and the earlier dates are reduced to one
    maximum per client before the join.
    """
    d = F.lit(as_date(day))
    with_client = invoices.filter(F.col("client_id").isNotNull())
    visitors = with_client.filter(F.col("invoice_date") == d).select("client_id").distinct()
    previous = (
        matching(with_client.filter(F.col("invoice_date") < d), visitors, ["client_id"])
        .groupBy("client_id")
        .agg(F.max("invoice_date").alias("previous_date"))
    )
    return visitors.join(previous, "client_id", "left").select(
        "client_id",
        date_id(d).alias("date_id"),
        d.alias("invoice_date"),
        F.datediff(d, F.col("previous_date")).cast("int").alias("days_since_last_purchase"),
    )


def daily_product_sales(lines: DataFrame, invoices: DataFrame, products: DataFrame) -> DataFrame:
    """Per (invoice date, product) sales of usable lines of known products.

    ``lines`` and ``invoices`` hold one row per id; filter ``invoices`` to
    the dates wanted before calling, and the filter reaches the scan.  Lines
    are reduced to one row per date and product before products are looked
    up, so a product on very many lines costs no more than another.
    Columns: date_id, invoice_date, product_id, quantity_sold (bigint),
    net_amount, discount_amount (decimal(18,2)), avg_unit_price.
    """
    return daily_sales_of(sales_lines(lines, invoices), products)


def daily_sales_of(sold: DataFrame, products: DataFrame) -> DataFrame:
    """The same from lines that already carry their invoice's date and their net."""
    known = products.select(F.col("id").alias("product_id")).distinct()
    return (
        sold.groupBy("invoice_date", "product_id")
        .agg(
            F.sum("quantity").alias("quantity_sold"),
            F.sum(cents(F.col("net"))).alias("net_cents"),  # whole numbers take half the room of decimals
            F.sum(cents(F.col("discount"))).alias("discount_cents"),
            F.sum(cents(F.col("unit_price"))).alias("price_cents"),
            F.count("unit_price").alias("price_lines"),
        )
        .join(known, "product_id", "left_semi")
        .select(
            date_id(F.col("invoice_date")).alias("date_id"),
            "invoice_date",
            "product_id",
            F.col("quantity_sold").cast("bigint").alias("quantity_sold"),
            money(F.col("net_cents")).alias("net_amount"),
            money(F.col("discount_cents")).alias("discount_amount"),
            mean_cents_rounded(F.col("price_cents"), F.col("price_lines")).alias("avg_unit_price"),
        )
    )


def client_product_units(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """All-history units per (client, product) from usable lines of invoices with a client.

    Neither the client nor the product has to exist in its table; zero and
    negative totals are kept.  Partial aggregation runs before the shuffle,
    so a client holding a large share of lines costs one row per product and
    map task, not one per line.
    """
    return client_units_of(sales_lines(lines, invoices))


def client_units_of(sold: DataFrame) -> DataFrame:
    """The same from lines that already carry their invoice's client."""
    return (
        sold.filter(F.col("client_id").isNotNull())
        .groupBy("client_id", "product_id")
        .agg(F.sum("quantity").cast("int").alias("quantity_sold"))
    )


def invoice_line_totals(lines: DataFrame) -> DataFrame:
    """Exact net total per invoice id over its usable lines, each line id once.

    Copies of a line share its invoice, so one shuffle by invoice id serves
    both dropping them and adding up.
    """
    return (
        usable_lines(lines)
        .filter(F.col("invoice_id").isNotNull())
        .repartition("invoice_id")
        .dropDuplicates(["invoice_id", "id"])
        .groupBy("invoice_id")
        .agg(F.sum(line_net(F.col("quantity"), F.col("unit_price"), F.col("discount"))).alias("line_total"))
    )


def invoice_totals(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Invoices with total_amount set to the net sum of their usable lines.

    Invoices without such lines keep their stored total; lines of missing
    invoices change nothing.  The line totals are aggregated before the
    join, so the join is one-to-one on invoice id.
    """
    totals = invoice_line_totals(lines).select(
        F.col("invoice_id").alias("id"), within_money(F.col("line_total")).alias("total_amount")
    )
    return update_from_join(invoices, totals, ["id"], ["total_amount"])


def within_money(total: Column) -> Column:
    """The total as decimal(9,2); one that does not fit stops the job in any session mode."""
    message = F.concat(F.lit("total does not fit decimal(9,2): "), total.cast("string"))
    return F.when(F.abs(total) >= 10_000_000, F.raise_error(message)).otherwise(total).cast("decimal(9,2)")


def invoice_total_mismatches(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Invoices whose stored total differs from the net sum of their usable lines."""
    totals = invoice_line_totals(lines)
    return (
        invoices.join(totals, invoices["id"] == totals["invoice_id"], "inner")
        .filter(F.col("total_amount") != F.col("line_total"))
        .select(
            "id",
            F.col("total_amount").alias("stored_total"),
            F.col("line_total").cast("decimal(18,2)").alias("line_total"),
            (F.col("total_amount") - F.col("line_total")).cast("decimal(18,2)").alias("difference"),
        )
    )
