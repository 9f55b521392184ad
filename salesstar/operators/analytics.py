"""Sales and client reports over the cleaned sources.

All reports start from the same cleaned views: invoices and lines once per
id, and *sales lines* (usable lines of present invoices, with the invoice's
date, client and the line net).  Aggregations are grouped by their natural
keys so Spark combines partial results before shuffling; windows are always
partitioned by a key whose group size is bounded (a client's distinct dates,
a day's products, a product's dates).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesstar.functions.expressions import age_band, as_date, date_id, day_name
from salesstar.operators.ranking import global_row_number
from salesstar.operators.sales import visit_gaps
from salesstar.sources.tables import usable_lines

WIDE = "decimal(18,2)"


# ------------------------------------------------------------------ clients
def client_lifetime_summary(client: DataFrame, invoices: DataFrame, sl: DataFrame) -> DataFrame:
    """One profile row per registered client, buyers or not."""
    inv = invoices.filter(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.min("invoice_date").alias("first_purchase_date"),
        F.max("invoice_date").alias("last_purchase_date"),
        F.countDistinct("invoice_date").alias("visit_dates"),
        F.countDistinct("id").alias("invoices"),
    )
    spend = sl.filter(F.col("client_id").isNotNull()).groupBy("client_id").agg(F.sum("net").alias("net_amount"))
    gap = F.datediff("last_purchase_date", "first_purchase_date") / (F.col("visit_dates") - 1)
    return (
        client.select(F.col("id").alias("client_id"))
        .distinct()
        .join(inv, "client_id", "left")
        .join(spend, "client_id", "left")
        .select(
            "client_id",
            "first_purchase_date",
            "last_purchase_date",
            F.coalesce("visit_dates", F.lit(0)).cast("bigint").alias("visit_dates"),
            F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
            F.coalesce(F.col("net_amount"), F.lit(0)).cast(WIDE).alias("net_amount"),
            F.when(F.col("visit_dates") >= 2, gap.cast("double")).alias("mean_gap_days"),
        )
    )


def client_rfm(invoices: DataFrame, sl: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Recency (days), frequency (invoices) and monetary (net) per buying client up to ``as_of``."""
    cutoff = F.lit(as_date(as_of))
    inv = invoices.filter(F.col("client_id").isNotNull() & (F.col("invoice_date") <= cutoff))
    base = inv.groupBy("client_id").agg(
        F.datediff(cutoff, F.max("invoice_date")).cast("int").alias("recency_days"),
        F.countDistinct("id").alias("frequency"),
    )
    money = (
        sl.filter(F.col("client_id").isNotNull() & (F.col("invoice_date") <= cutoff))
        .groupBy("client_id")
        .agg(F.sum("net").alias("monetary"))
    )
    return base.join(money, "client_id", "left").select(
        "client_id",
        "recency_days",
        F.col("frequency").cast("bigint").alias("frequency"),
        F.coalesce(F.col("monetary"), F.lit(0)).cast(WIDE).alias("monetary"),
    )


def rfm_scores(invoices: DataFrame, sl: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Quintile scores 1-5 for recency, frequency and monetary value (5 is best).

    The i-th of N clients in score order gets ``5 - floor(5 (i - 1) / N)``;
    ranks are global row numbers computed without a single-task window.
    """
    rfm = client_rfm(invoices, sl, as_of).checkpoint()
    n = F.lit(rfm.count())

    def score(df: DataFrame, order, name: str) -> DataFrame:
        ranked = global_row_number(df.select("client_id", *[c for c in df.columns if c != "client_id"]), order, "_i")
        return ranked.select("client_id", (5 - F.floor(5 * (F.col("_i") - 1) / n)).cast("int").alias(name))

    r = score(rfm, [F.col("recency_days").asc(), F.col("client_id").asc()], "r_score")
    f = score(rfm, [F.col("frequency").desc(), F.col("client_id").asc()], "f_score")
    m = score(rfm, [F.col("monetary").desc(), F.col("client_id").asc()], "m_score")
    return rfm.join(r, "client_id").join(f, "client_id").join(m, "client_id").select(
        "client_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"
    )


def cohort_retention(invoices: DataFrame) -> DataFrame:
    """Share of each first-purchase month's clients active in every later month."""
    month = F.trunc("invoice_date", "month")
    active = invoices.filter(F.col("client_id").isNotNull()).select("client_id", month.alias("month")).distinct()
    cohorts = active.groupBy("client_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_month = active.agg(F.max("month")).first()[0]
    if last_month is None:
        last_month = dt.date(1970, 1, 1)
    grid = sizes.select(
        "cohort",
        "cohort_size",
        F.explode(
            F.sequence(F.lit(0), F.months_between(F.lit(last_month), "cohort").cast("int"))
        ).alias("month_offset"),
    )
    counts = (
        active.join(cohorts, "client_id")
        .select("cohort", F.months_between("month", "cohort").cast("int").alias("month_offset"), "client_id")
        .groupBy("cohort", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_clients"))
    )
    return grid.join(counts, ["cohort", "month_offset"], "left").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        F.col("month_offset").cast("int").alias("month_offset"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.coalesce("active_clients", F.lit(0)).cast("bigint").alias("active_clients"),
        (F.coalesce("active_clients", F.lit(0)) / F.col("cohort_size")).cast("double").alias("retention"),
    )


def new_vs_returning_daily(invoices: DataFrame) -> DataFrame:
    """Per invoice date: clients buying for the first time and clients who bought before."""
    visits = invoices.filter(F.col("client_id").isNotNull()).select("client_id", "invoice_date").distinct()
    first = visits.groupBy("client_id").agg(F.min("invoice_date").alias("first_date"))
    is_new = F.col("invoice_date") == F.col("first_date")
    return (
        visits.join(first, "client_id")
        .groupBy("invoice_date")
        .agg(F.count_if(is_new).alias("new_clients"), F.count_if(~is_new).alias("returning_clients"))
        .select(
            date_id(F.col("invoice_date")).alias("date_id"),
            F.col("new_clients").cast("bigint").alias("new_clients"),
            F.col("returning_clients").cast("bigint").alias("returning_clients"),
        )
    )


def lapsed_clients(invoices: DataFrame, as_of: dt.date | str, days: int) -> DataFrame:
    """Clients whose latest purchase up to ``as_of`` is more than ``days`` days before it."""
    cutoff = F.lit(as_date(as_of))
    last = (
        invoices.filter(F.col("client_id").isNotNull() & (F.col("invoice_date") <= cutoff))
        .groupBy("client_id")
        .agg(F.max("invoice_date").alias("last_purchase_date"))
    )
    since = F.datediff(cutoff, F.col("last_purchase_date"))
    return last.filter(since > days).select(
        "client_id", "last_purchase_date", since.cast("int").alias("days_since")
    )


def visit_gap_by_age_band(invoices: DataFrame, client: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Count, mean, lower median and maximum of visit gaps per client age band.

    The median is exact without gathering a band's gaps in one place: gaps
    are counted per (band, gap value), and the cumulative count runs over
    the distinct gap values of a band, which are few.
    """
    bands = client.select(F.col("id").alias("client_id"), age_band(F.col("birth_date"), F.lit(as_date(as_of))).alias("age_band"))
    gaps = (
        visit_gaps(invoices)
        .filter(F.col("days_since_last_purchase").isNotNull())
        .join(bands, "client_id")
        .select("age_band", F.col("days_since_last_purchase").alias("gap"))
    )
    hist = gaps.groupBy("age_band", "gap").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("age_band").orderBy("gap").rowsBetween(Window.unboundedPreceding, 0)
    wb = Window.partitionBy("age_band")
    cum = hist.select(
        "age_band",
        "gap",
        "n",
        F.sum("n").over(w).alias("cum"),
        F.sum("n").over(wb).alias("total"),
    )
    median = (
        cum.filter(F.col("cum") * 2 >= F.col("total"))
        .groupBy("age_band")
        .agg(F.min("gap").alias("median_gap"))
    )
    stats = hist.groupBy("age_band").agg(
        F.sum("n").alias("gaps"),
        (F.sum(F.col("n") * F.col("gap")) / F.sum("n")).alias("mean_gap"),
        F.max("gap").alias("max_gap"),
    )
    return stats.join(median, "age_band").select(
        "age_band",
        F.col("gaps").cast("bigint").alias("gaps"),
        F.col("mean_gap").cast("double").alias("mean_gap"),
        F.col("median_gap").cast("int").alias("median_gap"),
        F.col("max_gap").cast("int").alias("max_gap"),
    )


def client_product_totals(sl: DataFrame) -> DataFrame:
    return (
        sl.filter(F.col("client_id").isNotNull())
        .groupBy("client_id", "product_id")
        .agg(F.sum("quantity").cast("bigint").alias("quantity_sold"))
    )


def client_top_products(sl: DataFrame, k: int = 3) -> DataFrame:
    """Each client's ``k`` most-bought products by all-time units (ties: smaller product id)."""
    w = Window.partitionBy("client_id").orderBy(F.col("quantity_sold").desc(), F.col("product_id").asc())
    return (
        client_product_totals(sl)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("client_id", F.col("rank").cast("int").alias("rank"), "product_id", "quantity_sold")
    )


def product_penetration(sl: DataFrame) -> DataFrame:
    """Share of buying clients who ever bought each product."""
    buyers = sl.filter(F.col("client_id").isNotNull()).select("product_id", "client_id").distinct()
    total = buyers.select("client_id").distinct().count()
    per = buyers.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    return per.select(
        "product_id",
        F.col("buyers").cast("bigint").alias("buyers"),
        (F.col("buyers") / F.lit(max(total, 1))).cast("double").alias("penetration"),
    )


def sales_by_age_band(sl: DataFrame, client: DataFrame, as_of: dt.date | str) -> DataFrame:
    """All-time sales by age band and normalised sex, for clients present in the client table.

    Lines are reduced to one row per client before clients are looked up.  An
    invoice has one client, so invoices per client add up.
    """
    bought = sl.filter(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.countDistinct("invoice_id").alias("invoices"), F.sum("quantity").alias("quantity"), F.sum("net").alias("net")
    )
    people = client.select(
        F.col("id").alias("client_id"),
        age_band(F.col("birth_date"), F.lit(as_date(as_of))).alias("age_band"),
        F.upper(F.trim(F.col("sex"))).alias("sex"),
    )
    # a client listed more than once counts once, but its sales count for each listing
    listed = people.groupBy("client_id", "age_band", "sex").agg(F.count(F.lit(1)).alias("times"))
    return (
        bought.join(listed, "client_id")
        .groupBy("age_band", "sex")
        .agg(
            F.count(F.lit(1)).alias("clients"),
            F.sum("invoices").alias("invoices"),
            F.sum(F.col("quantity") * F.col("times")).cast("bigint").alias("quantity_sold"),
            F.sum(F.col("net") * F.col("times")).cast(WIDE).alias("net_amount"),
        )
        .select(
            "age_band",
            "sex",
            F.col("clients").cast("bigint").alias("clients"),
            F.col("invoices").cast("bigint").alias("invoices"),
            "quantity_sold",
            "net_amount",
        )
    )


def top_clients_by_spend(sl: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` clients with the highest all-time net spend (a top-k report).

    ``orderBy(...).limit(k)`` runs as a per-partition top-k followed by a
    merge of ``k`` rows per partition, never a full sort.
    """
    per = (
        sl.filter(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(F.sum("net").cast(WIDE).alias("net_amount"), F.countDistinct("invoice_id").alias("invoices"))
    )
    top = per.orderBy(F.col("net_amount").desc(), F.col("client_id").asc()).limit(k)
    w = Window.orderBy(F.col("net_amount").desc(), F.col("client_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "client_id",
        "net_amount",
        F.col("invoices").cast("bigint").alias("invoices"),
    )


# ----------------------------------------------------------------- products
def dormant_products(product: DataFrame, sl: DataFrame, as_of: dt.date | str, days: int) -> DataFrame:
    """Catalog products without a sale in the ``days`` days up to ``as_of``, with their last sale date."""
    cutoff = as_date(as_of)
    last = (
        sl.filter(F.col("invoice_date") <= F.lit(cutoff))
        .groupBy("product_id")
        .agg(F.max("invoice_date").alias("last_sold_date"))
    )
    since = F.lit(cutoff - dt.timedelta(days=days))
    return (
        product.select(F.col("id").alias("product_id"), "name")
        .join(last, "product_id", "left")
        .filter(F.col("last_sold_date").isNull() | (F.col("last_sold_date") <= since))
        .select("product_id", "name", "last_sold_date")
    )


def basket_size_distribution(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """How many invoices have each number of usable lines (0 included) and their units."""
    per = usable_lines(lines).groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("u")
    )
    return (
        invoices.select(F.col("id").alias("invoice_id"))
        .join(per, "invoice_id", "left")
        .groupBy(F.coalesce("n", F.lit(0)).alias("lines"))
        .agg(F.count(F.lit(1)).alias("invoices"), F.coalesce(F.sum("u"), F.lit(0)).alias("units"))
        .select(
            F.col("lines").cast("bigint").alias("lines"),
            F.col("invoices").cast("bigint").alias("invoices"),
            F.col("units").cast("bigint").alias("units"),
        )
    )


def late_arrival_days(invoices: DataFrame) -> DataFrame:
    """Sale dates with invoices recorded on a later calendar day."""
    delay = F.datediff(F.to_date("recorded_at"), F.col("invoice_date"))
    return (
        invoices.groupBy("invoice_date")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.count_if(delay > 0).alias("late_invoices"),
            F.max(delay).alias("max_delay_days"),
        )
        .filter(F.col("late_invoices") > 0)
        .select(
            date_id(F.col("invoice_date")).alias("date_id"),
            F.col("invoices").cast("bigint").alias("invoices"),
            F.col("late_invoices").cast("bigint").alias("late_invoices"),
            F.col("max_delay_days").cast("int").alias("max_delay_days"),
        )
    )


def combo_daily_sales(sl: DataFrame, combo: DataFrame, combo_product: DataFrame) -> DataFrame:
    """Daily units and net per bundle; a line counts once for every bundle listing its product.

    Lines are first reduced to one row per (date, product); only then are
    they multiplied out over the bundle membership.
    """
    daily = sl.groupBy("invoice_date", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("q"), F.sum("net").alias("n")
    )
    members = combo_product.select("product_id", "combo_id").distinct()
    names = combo.select(F.col("id").alias("combo_id"), F.col("name").alias("combo_name"))
    return (
        daily.join(members, "product_id")
        .groupBy("invoice_date", "combo_id")
        .agg(F.sum("lines").alias("lines"), F.sum("q").alias("quantity_sold"), F.sum("n").alias("net_amount"))
        .join(names, "combo_id", "left")
        .select(
            date_id(F.col("invoice_date")).alias("date_id"),
            "combo_id",
            "combo_name",
            F.col("lines").cast("bigint").alias("lines"),
            F.col("quantity_sold").cast("bigint").alias("quantity_sold"),
            F.col("net_amount").cast(WIDE).alias("net_amount"),
        )
    )


def sales_calendar_rollup(sl: DataFrame) -> DataFrame:
    """Net sales and units by day, with month, year and grand-total subtotals (a rollup)."""
    # An invoice has one date, so invoices per date add up, and only one row
    # per date is copied for the subtotals.
    daily = sl.groupBy("invoice_date").agg(
        F.sum("quantity").alias("quantity"), F.sum("net").alias("net"), F.countDistinct("invoice_id").alias("invoices")
    )
    g = (
        daily.select(
            F.year("invoice_date").alias("year"),
            F.month("invoice_date").alias("month"),
            F.dayofmonth("invoice_date").alias("day"),
            "quantity",
            "net",
            "invoices",
        )
        .rollup("year", "month", "day")
        .agg(
            F.grouping_id().alias("gid"),
            F.sum("quantity").cast("bigint").alias("quantity_sold"),
            F.sum("net").cast(WIDE).alias("net_amount"),
            F.sum("invoices").cast("bigint").alias("invoices"),
        )
    )
    level = (
        F.when(F.col("gid") == 0, "day").when(F.col("gid") == 1, "month").when(F.col("gid") == 3, "year").otherwise("all")
    )
    return g.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("day").cast("int").alias("day"),
        level.alias("level"),
        "quantity_sold",
        "net_amount",
        "invoices",
    )


def top_products_by_month(daily: DataFrame, product: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest net sales in each calendar month."""
    monthly = daily.groupBy(F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"), "product_id").agg(
        F.sum("quantity_sold").cast("bigint").alias("quantity_sold"), F.sum("net_amount").cast(WIDE).alias("net_amount")
    )
    w = Window.partitionBy("year", "month").orderBy(F.col("net_amount").desc(), F.col("product_id").asc())
    names = product.select(F.col("id").alias("product_id"), "name")
    return (
        monthly.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .join(names, "product_id", "left")
        .select(
            F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
            F.col("rank").cast("int").alias("rank"),
            "product_id",
            "name",
            "quantity_sold",
            "net_amount",
        )
    )


def weekday_sales_profile(sl: DataFrame) -> DataFrame:
    """Units, net and trading dates per weekday (Sunday 1 to Saturday 7)."""
    return (
        sl.groupBy(F.dayofweek("invoice_date").alias("day_of_week"))
        .agg(
            F.first(day_name(F.col("invoice_date"))).alias("day_name"),
            F.countDistinct("invoice_date").alias("dates"),
            F.sum("quantity").cast("bigint").alias("quantity_sold"),
            F.sum("net").cast(WIDE).alias("net_amount"),
        )
        .select(
            F.col("day_of_week").cast("int").alias("day_of_week"),
            "day_name",
            F.col("dates").cast("bigint").alias("dates"),
            "quantity_sold",
            "net_amount",
            (F.col("net_amount") / F.col("dates")).cast("double").alias("avg_net_per_date"),
        )
    )


def top_products_by_day(daily: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by net amount on every invoice date."""
    w = Window.partitionBy("date_id").orderBy(F.col("net_amount").desc(), F.col("product_id").asc())
    return (
        daily.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(
            "date_id",
            F.col("rank").cast("int").alias("rank"),
            "product_id",
            F.col("quantity_sold").cast("bigint").alias("quantity_sold"),
            F.col("net_amount").cast(WIDE).alias("net_amount"),
        )
    )


def product_running_totals(daily: DataFrame) -> DataFrame:
    """Cumulative units and net per product through each date it sold."""
    w = Window.partitionBy("product_id").orderBy("date_id").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "product_id",
        "date_id",
        F.col("quantity_sold").cast("bigint").alias("quantity_sold"),
        F.col("net_amount").cast(WIDE).alias("net_amount"),
        F.sum("quantity_sold").over(w).cast("bigint").alias("cumulative_quantity"),
        F.sum("net_amount").over(w).cast(WIDE).alias("cumulative_net"),
    )


def product_moving_average(daily: DataFrame) -> DataFrame:
    """Seven-calendar-day trailing mean of daily units; days without sales count as zero."""
    day_number = F.datediff(F.col("invoice_date"), F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("product_id").orderBy("_day").rangeBetween(-6, 0)
    return daily.withColumn("_day", day_number).select(
        "product_id",
        "date_id",
        F.col("quantity_sold").cast("bigint").alias("quantity_sold"),
        (F.sum("quantity_sold").over(w) / F.lit(7.0)).alias("avg_quantity_7d"),
    )


def discount_share_by_product(sl: DataFrame) -> DataFrame:
    """Gross sales, discount given and the discount's share of gross, per product."""
    gross = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    return (
        sl.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(gross).cast(WIDE).alias("gross_amount"),
            F.sum("discount").cast(WIDE).alias("discount_amount"),
        )
        .select(
            "product_id",
            F.col("lines").cast("bigint").alias("lines"),
            "gross_amount",
            "discount_amount",
            F.when(F.col("gross_amount") != 0, (F.col("discount_amount") / F.col("gross_amount")).cast("double")).alias(
                "discount_share"
            ),
        )
    )


def price_deviation_by_product(lines: DataFrame, product: DataFrame) -> DataFrame:
    """How often lines sold below, at or above the list price, and the price range seen.

    Lines are counted per product and price before products are looked up.
    """
    listed = product.filter(F.col("price").isNotNull()).select(F.col("id").alias("product_id"), F.col("price").alias("list_price"))
    priced = lines.filter(F.col("unit_price").isNotNull()).groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    p = F.col("unit_price")
    lp = F.col("list_price")

    def lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return (
        priced.join(listed, "product_id")
        .groupBy("product_id", "list_price")
        .agg(
            lines_where(p < lp).alias("lines_below"),
            lines_where(p == lp).alias("lines_at"),
            lines_where(p > lp).alias("lines_above"),
            F.min(p).alias("min_unit_price"),
            F.max(p).alias("max_unit_price"),
        )
        .select(
            "product_id",
            "list_price",
            F.col("lines_below").cast("bigint").alias("lines_below"),
            F.col("lines_at").cast("bigint").alias("lines_at"),
            F.col("lines_above").cast("bigint").alias("lines_above"),
            "min_unit_price",
            "max_unit_price",
        )
    )


def negative_net_lines(lines: DataFrame) -> DataFrame:
    """Usable lines whose net (quantity x price - discount) is below zero."""
    net = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price") - F.col("discount")
    return (
        usable_lines(lines)
        .withColumn("net", net.cast(WIDE))
        .filter(F.col("net") < 0)
        .select("id", "invoice_id", "product_id", "quantity", "unit_price", "discount", "net")
    )


def branch_region_sales(daily_with_branch: DataFrame, branch: DataFrame) -> DataFrame:
    """Daily units and net per branch and region, from the branch assigned in the daily sales fact."""
    b = branch.select(F.col("id").alias("branch_id"), "city", "region")
    return (
        daily_with_branch.join(F.broadcast(b), "branch_id")
        .groupBy("date_id", "branch_id", "city", "region")
        .agg(
            F.countDistinct("product_id").alias("products"),
            F.sum("quantity_sold").cast("bigint").alias("quantity_sold"),
            F.sum("net_amount").cast(WIDE).alias("net_amount"),
        )
        .select("date_id", "branch_id", "city", "region", F.col("products").cast("bigint").alias("products"), "quantity_sold", "net_amount")
    )
