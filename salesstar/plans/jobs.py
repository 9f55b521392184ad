"""Ready-to-run jobs over a folder of extracts: each takes ``(spark, folder)``.

``folder`` holds one ``<table>.parquet`` per source table.  Jobs that build
a warehouse create a fresh one below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) so that runs never see each other's tables.
Parameters keep their documented defaults and can be passed by keyword.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstar.functions.expressions import AGE_BAND_LABELS, as_date, date_key
from salesstar.operators import analytics, approx, audit, constraints, history, identity, mining, models, profile, recommend, sales, similar
from salesstar.operators.keys import assign_ids
from salesstar.plans import clients, generate, loads, nightly
from salesstar.plans.warehouse import DROP_ORDER, Warehouse
from salesstar.session import shared_dir
from salesstar.sources import csv as csv_file
from salesstar.sources.schemas import OPERATIONAL_TABLES, PRIMARY_KEYS
from salesstar.sources.tables import Sources, dedup, source_path, usable_lines, without_copies
from salesstar.streaming import feeds

DEFAULT_DAY = dt.date(2026, 3, 14)
DEFAULT_RUN_DATE = dt.date(2026, 3, 15)
FIRST_DAY = dt.date(2025, 7, 1)
LAST_DAY = dt.date(2026, 6, 30)
BACKFILL_AS_OF = dt.date(2026, 7, 1)
STREAM_AS_OF = dt.date(2026, 8, 15)
LATE_CUTOFF = dt.datetime(2026, 4, 1, 0, 0, 0)


def new_warehouse(spark: SparkSession, label: str = "warehouse") -> Warehouse:
    """A fresh, empty warehouse database below the shared folder."""
    tag = uuid.uuid4().hex[:12]
    wh = Warehouse(spark, f"{label}_{tag}", location=f"{shared_dir(spark)}/{label}-{tag}")
    wh.create()
    return wh


# ------------------------------------------------------------ fact queries
def visit_gaps_all_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Days since each client's previous purchase date, for every client and purchase date."""
    gaps = sales.visit_gaps(Sources(spark, folder)["invoice"])
    return gaps.select("client_id", "date_id", "invoice_date", "days_since_last_purchase")


def daily_sales_all_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Per-product daily sales for every invoice date at once."""
    src = Sources(spark, folder)
    return sales.daily_product_sales(src["invoice_line"], src.invoices(), src["product"]).select(
        "date_id",
        "product_id",
        F.col("quantity_sold").cast("int").alias("quantity_sold"),
        sales.within_money(F.col("net_amount")).alias("net_amount"),
        sales.within_money(F.col("discount_amount")).alias("discount_amount"),
        "avg_unit_price",
    )


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices with their total recomputed from their lines, written as a new invoice table."""
    src = Sources(spark, folder)
    wh = new_warehouse(spark, "invoice_totals")
    wh.replace("invoice", sales.invoice_totals(src.invoices(), src["invoice_line"]), ["id"])
    return wh.table("invoice")


def invoice_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices whose stored total differs from the net sum of their lines."""
    src = Sources(spark, folder)
    return sales.invoice_total_mismatches(src.invoices(), src["invoice_line"])


# ------------------------------------------------------- warehouse loads
def dim_date_load(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar rows for every date from the first to the last invoice date, days without sales included."""
    src = Sources(spark, folder)
    first, last = src["invoice"].agg(F.min("invoice_date"), F.max("invoice_date")).first()
    wh = new_warehouse(spark)
    if first is not None:
        loads.dim_date_load(wh, loads.date_range(spark, first, last))
    return wh.table("dim_date")


def dim_branch_load(spark: SparkSession, folder: str) -> DataFrame:
    wh = new_warehouse(spark)
    loads.dim_branch_load(wh, Sources(spark, folder)["branch"])
    return wh.table("dim_branch")


def dim_client_load(spark: SparkSession, folder: str, as_of: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    wh = new_warehouse(spark)
    loads.dim_client_load(wh, Sources(spark, folder)["client"], as_of)
    return wh.table("dim_client")


def dim_product_load(spark: SparkSession, folder: str) -> DataFrame:
    wh = new_warehouse(spark)
    loads.dim_product_load(wh, Sources(spark, folder)["product"])
    return wh.table("dim_product")


def fact_visit_load(spark: SparkSession, folder: str, day: dt.date | str = DEFAULT_DAY) -> DataFrame:
    wh = new_warehouse(spark)
    loads.fact_visit_load(wh, Sources(spark, folder), day)
    key = int(as_date(day).strftime("%Y%m%d"))
    return wh.table("fact_visit").filter(F.col("date_id") == key).select(
        "id", "client_id", "date_id", "days_since_last_purchase"
    )


def fact_daily_sales_load(spark: SparkSession, folder: str, day: dt.date | str = DEFAULT_DAY) -> DataFrame:
    wh = new_warehouse(spark)
    loads.fact_daily_sales_load(wh, Sources(spark, folder), day)
    key = int(as_date(day).strftime("%Y%m%d"))
    return wh.table("fact_daily_sales").filter(F.col("date_id") == key).select(
        "id", "date_id", "product_id", "branch_id", "quantity_sold", "net_amount", "discount_amount", "avg_unit_price"
    )


def fact_client_product_load(spark: SparkSession, folder: str) -> DataFrame:
    wh = new_warehouse(spark)
    loads.fact_client_product_load(wh, Sources(spark, folder))
    return wh.table("fact_client_product").select("id", "client_id", "product_id", "quantity_sold")


def warehouse_load_day(
    spark: SparkSession,
    folder: str,
    day: dt.date | str = DEFAULT_DAY,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    return loads.warehouse_load_day(new_warehouse(spark), Sources(spark, folder), day, as_of)


def load_previous_day(spark: SparkSession, folder: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    return loads.load_previous_day(new_warehouse(spark), Sources(spark, folder), run_date)


def backfill_range(
    spark: SparkSession,
    folder: str,
    start: dt.date | str = FIRST_DAY,
    end: dt.date | str = LAST_DAY,
    as_of: dt.date | str = BACKFILL_AS_OF,
) -> DataFrame:
    return loads.backfill_range(new_warehouse(spark), Sources(spark, folder), start, end, as_of)


def reload_late_days(
    spark: SparkSession,
    folder: str,
    cutoff: dt.datetime = LATE_CUTOFF,
    as_of: dt.date | str = STREAM_AS_OF,
) -> DataFrame:
    """Backfill with invoices recorded before ``cutoff``, then reload the days later invoices touch.

    Returns the visits of clients who have a late invoice.
    """
    full = Sources(spark, folder)
    invoice = full["invoice"]
    early = full.with_tables(invoice=invoice.filter(F.col("recorded_at") < F.lit(cutoff)))
    wh = new_warehouse(spark)
    loads.backfill_range(wh, early, FIRST_DAY, LAST_DAY, as_of)
    late = invoice.filter(F.col("recorded_at") >= F.lit(cutoff))
    loads.reload_days(wh, full, late, as_of)
    late_clients = late.filter(F.col("client_id").isNotNull()).select("client_id").distinct()
    return (
        wh.table("fact_visit")
        .join(late_clients, "client_id", "left_semi")
        .select("client_id", "date_id", "days_since_last_purchase")
    )


def run_nightly_loads(
    spark: SparkSession, folder: str, first_run: dt.date | str = dt.date(2026, 3, 9), runs: int = 7
) -> DataFrame:
    """Nightly loads on successive dates, each from what arrived since the last; what each changed in the facts."""
    src, first = Sources(spark, folder), as_date(first_run)
    wh = new_warehouse(spark)
    nightly.start_nightly_loads(wh, src, FIRST_DAY, first - dt.timedelta(days=1))
    done = [nightly.nightly_load(wh, src, first + dt.timedelta(days=i)) for i in range(runs)]
    return spark.createDataFrame(
        [tuple(vars(changes).values()) for changes in done],
        "run_date date, visits_added bigint, gaps_changed bigint, sales_added bigint, sales_changed bigint, "
        "net_change decimal(18,2), totals_changed bigint",
    )


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-fact counts and totals after a full backfill, with a units cross-check against the lines."""
    src = Sources(spark, folder)
    wh = new_warehouse(spark)
    loads.backfill_range(wh, src, FIRST_DAY, LAST_DAY, BACKFILL_AS_OF)
    sl = src.sales_lines()
    known = src["product"].select(F.col("id").alias("product_id"))
    daily_units = (
        sl.filter(F.col("invoice_date").between(F.lit(FIRST_DAY), F.lit(LAST_DAY)))
        .join(known, "product_id", "left_semi")
        .agg(F.sum("quantity").cast("bigint"))
        .first()[0]
    )
    client_units = sl.filter(F.col("client_id").isNotNull()).agg(F.sum("quantity").cast("bigint")).first()[0]

    def agree(expected):
        return F.coalesce(F.col("quantity_total"), F.lit(0)) == F.lit(expected or 0)

    visit = wh.table("fact_visit").agg(
        F.lit("fact_visit").alias("fact_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("days_since_last_purchase").isNull()).alias("null_gap_count"),
        F.lit(None).cast("bigint").alias("quantity_total"),
        F.lit(None).cast("decimal(18,2)").alias("net_total"),
        F.lit(None).cast("boolean").alias("units_agree"),
    )
    daily = (
        wh.table("fact_daily_sales")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum("quantity_sold").cast("bigint").alias("quantity_total"),
            F.sum("net_amount").cast("decimal(18,2)").alias("net_total"),
        )
        .select(
            F.lit("fact_daily_sales").alias("fact_name"),
            "row_count",
            F.lit(None).cast("bigint").alias("null_gap_count"),
            "quantity_total",
            "net_total",
            agree(daily_units).alias("units_agree"),
        )
    )
    client = (
        wh.table("fact_client_product")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("quantity_sold").cast("bigint").alias("quantity_total"))
        .select(
            F.lit("fact_client_product").alias("fact_name"),
            "row_count",
            F.lit(None).cast("bigint").alias("null_gap_count"),
            "quantity_total",
            F.lit(None).cast("decimal(18,2)").alias("net_total"),
            agree(client_units).alias("units_agree"),
        )
    )
    return visit.unionByName(daily).unionByName(client)


def check_natural_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key values held by more than one row in a fully backfilled warehouse (none expected)."""
    wh = new_warehouse(spark)
    loads.backfill_range(wh, Sources(spark, folder), FIRST_DAY, LAST_DAY, BACKFILL_AS_OF)
    return wh.natural_key_violations()


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Visits after two consecutive backfills, flagged by whether the first load already had them."""
    src = Sources(spark, folder)
    wh = new_warehouse(spark)
    loads.backfill_range(wh, src, FIRST_DAY, dt.date(2025, 12, 31), BACKFILL_AS_OF)
    snapshot = wh.name("fact_visit_first_load")
    wh.table("fact_visit").select("client_id", "date_id").write.saveAsTable(snapshot)
    loads.backfill_range(wh, src, dt.date(2026, 1, 1), LAST_DAY, BACKFILL_AS_OF)
    first_keys = spark.table(snapshot).withColumn("first_load", F.lit(True))
    return (
        wh.table("fact_visit")
        .join(first_keys, ["client_id", "date_id"], "left")
        .select("client_id", "date_id", "id", F.coalesce(F.col("first_load"), F.lit(False)).alias("first_load"))
    )


def check_age_band_domain(spark: SparkSession, folder: str) -> DataFrame:
    """dim_client rows whose age band is not one of the nine labels (none expected)."""
    wh = new_warehouse(spark)
    loads.dim_client_load(wh, Sources(spark, folder)["client"], DEFAULT_RUN_DATE)
    band = F.col("age_band")
    return wh.table("dim_client").filter(band.isNotNull() & ~band.isin(*AGE_BAND_LABELS)).select("id", "age_band")


# ------------------------------------------------------------ source checks
def _operational(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    src = Sources(spark, folder)
    return {t: src[t] for t in OPERATIONAL_TABLES}


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return constraints.check_primary_keys(_operational(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return constraints.check_foreign_keys(_operational(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return constraints.check_not_null(_operational(spark, folder))


def check_type_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return constraints.check_type_bounds(_operational(spark, folder))


def validate_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the six sources; clean copies and a quarantine are written to a fresh database."""
    tables = _operational(spark, folder)
    wh = new_warehouse(spark, "validated")
    loads.load_source_tables(wh, tables)
    constraints.source_violations(tables).write.saveAsTable(wh.name("violations"))
    return wh.table("violations")


def load_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the extracts into the declared source tables; rows with faults go to a quarantine."""
    return loads.load_source_tables(new_warehouse(spark, "sources"), _operational(spark, folder))


def archive_old_facts(spark: SparkSession, folder: str, keep_from: dt.date | str = dt.date(2026, 1, 1)) -> DataFrame:
    """Move facts dated before ``keep_from`` to archives; rows and totals per fact and month."""
    wh = new_warehouse(spark)
    loads.backfill_range(wh, Sources(spark, folder), FIRST_DAY, LAST_DAY, BACKFILL_AS_OF)
    return loads.archive_old_facts(wh, keep_from)


def restore_archived_facts(
    spark: SparkSession,
    folder: str,
    cutoff: dt.datetime = dt.datetime(2026, 1, 1),
    keep_from: dt.date | str = dt.date(2026, 1, 1),
    restore_from: dt.date | str = dt.date(2025, 11, 1),
) -> DataFrame:
    """Archive facts dated before ``keep_from``, then bring the days from ``restore_from`` on back, corrected.

    The facts first know only invoices recorded before ``cutoff``; the days
    brought back take in all others.  One row per fact and restored date.
    """
    full = Sources(spark, folder)
    early = full.with_tables(invoice=full["invoice"].filter(F.col("recorded_at") < F.lit(cutoff)))
    wh = new_warehouse(spark)
    loads.backfill_range(wh, early, FIRST_DAY, LAST_DAY, BACKFILL_AS_OF)
    loads.archive_old_facts(wh, keep_from)
    known = {fact: wh.last_id(fact) for fact in loads.DAY_FACTS}  # rows loaded later have larger ids
    first, last = date_key(restore_from), date_key(keep_from)
    loads.restore_archived_days(wh, F.col("date_id") >= first)
    loads.backfill_range(wh, full, restore_from, LAST_DAY, BACKFILL_AS_OF)
    parts = []
    for fact in loads.DAY_FACTS:
        visits = fact == "fact_visit"
        rows = wh.table(fact).filter(F.col("date_id").between(first, last - 1))

        def total(column: str, there: bool, kind: str) -> Column:
            return (F.coalesce(F.sum(column), F.lit(0)) if there else F.lit(None)).cast(kind)

        parts.append(
            rows.groupBy(F.lit(fact).alias("fact_name"), "date_id").agg(
                F.count_if(F.col("id") <= known[fact]).alias("archived_rows"),
                F.count_if(F.col("id") > known[fact]).alias("new_rows"),
                total("days_since_last_purchase", visits, "bigint").alias("gap_total"),
                total("quantity_sold", not visits, "bigint").alias("quantity_total"),
                total("net_amount", not visits, "decimal(18,2)").alias("net_total"),
            )
        )
    return parts[0].unionByName(parts[1])


def _store(wh: Warehouse, src: Sources, tables: tuple[str, ...]) -> None:
    """Store source tables with each key once."""
    for table in tables:
        wh.replace(table, without_copies(src[table], PRIMARY_KEYS[table]))


def forget_clients(spark: SparkSession, folder: str, client_ids: DataFrame | None = None) -> DataFrame:
    """Erase clients (default: every id divisible by 50) from a filled warehouse and its archive; rows erased and left."""
    src = Sources(spark, folder)
    wh = new_warehouse(spark)
    _store(wh, src, ("client", "invoice", "invoice_line"))
    loads.backfill_range(wh, src, FIRST_DAY, LAST_DAY, BACKFILL_AS_OF)
    loads.archive_old_facts(wh, dt.date(2026, 1, 1))
    if client_ids is None:
        client_ids = src["client"].filter(F.col("id") % 50 == 0).select("id")
    erased = clients.forget_clients(wh, client_ids)
    archive = F.col("table_name") == "archive_fact_visit"
    return erased.withColumn("table_name", F.when(archive, "fact_visit_archive").otherwise(F.col("table_name")))


def merge_duplicate_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Merge clients registered more than once in a filled warehouse; the visits of the kept clients."""
    src = Sources(spark, folder)
    wh = new_warehouse(spark)
    _store(wh, src, ("client", "invoice", "invoice_line"))
    loads.backfill_range(wh, src, FIRST_DAY, LAST_DAY, BACKFILL_AS_OF)
    kept = clients.merge_duplicate_clients(wh)
    visits = wh.table("fact_visit").join(kept, "client_id", "left_semi")
    return visits.select("client_id", "date_id", "days_since_last_purchase")


def drop_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Fill a warehouse, then drop its tables, children first; returns the order and the rows each held."""
    src = Sources(spark, folder)
    wh = new_warehouse(spark)
    _store(wh, src, OPERATIONAL_TABLES)
    loads.backfill_range(wh, src, FIRST_DAY, LAST_DAY, BACKFILL_AS_OF)
    rows = {table: wh.table(table).count() for table in DROP_ORDER}
    wh.drop()
    dropped = [(table, place, rows[table]) for place, table in enumerate(DROP_ORDER, 1)]
    return spark.createDataFrame(dropped, "table_name string, drop_order int, rows_dropped bigint")


def deduplicate_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write one row per id of invoices and lines, and report the copies removed."""
    src = Sources(spark, folder)
    wh = new_warehouse(spark, "deduplicated")
    parts = []
    for table in ("invoice", "invoice_line"):
        raw = src[table]
        wh.replace(table, dedup(raw))
        read = raw.count()
        kept = wh.table(table).count()
        parts.append((table, read, kept, read - kept))
    return spark.createDataFrame(
        parts, "table_name string, rows_read bigint, rows_kept bigint, copies_removed bigint"
    )


def missing_invoice_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps in the invoice numbering, with the sales lines that name an invoice which never arrived."""
    src = Sources(spark, folder)
    return audit.missing_invoice_numbers(src["invoice"], src["invoice_line"])


def audit_nightly_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale date, what the nightly load left out or got wrong because rows arrived after it ran."""
    src = Sources(spark, folder)
    return audit.audit_nightly_loads(src.invoices(), src["invoice_line"], src["product"])


def duplicate_product_names(spark: SparkSession, folder: str) -> DataFrame:
    return identity.duplicate_product_names(Sources(spark, folder)["product"])


def client_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    return identity.client_identity_groups(Sources(spark, folder)["client"])


# --------------------------------------------------------------------- CSV
def _visits_with_ids(spark: SparkSession, folder: str) -> DataFrame:
    gaps = sales.visit_gaps(Sources(spark, folder).invoices()).select(
        F.lit(None).cast("bigint").alias("id"), "client_id", "date_id", "days_since_last_purchase"
    )
    return assign_ids(gaps, ["client_id", "date_id"], 0, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def csv_export_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Export visits with surrogate ids as CSV and read the file back."""
    path = f"{shared_dir(spark)}/visits-csv-{uuid.uuid4().hex[:12]}"
    csv_file.csv_export(_visits_with_ids(spark, folder).select("id", "client_id", "date_id", "days_since_last_purchase"), path)
    return csv_file.csv_import(spark, path)


def csv_import_visits(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Read a visit export with its declared schema (malformed rows fail the read); without ``path`` one is written first."""
    return csv_file.csv_import(spark, path) if path else csv_export_visits(spark, folder)


# --------------------------------------------------------------- reports
def client_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return analytics.client_lifetime_summary(src["client"], src.invoices(), src.sales_lines())


def rfm_scores(spark: SparkSession, folder: str, as_of: dt.date | str = BACKFILL_AS_OF) -> DataFrame:
    src = Sources(spark, folder)
    return analytics.rfm_scores(src.invoices(), src.sales_lines(), as_of)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cohort_retention(Sources(spark, folder).invoices())


def new_vs_returning_daily(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.new_vs_returning_daily(Sources(spark, folder).invoices())


def lapsed_clients(spark: SparkSession, folder: str, as_of: dt.date | str = BACKFILL_AS_OF, days: int = 60) -> DataFrame:
    return analytics.lapsed_clients(Sources(spark, folder).invoices(), as_of, days)


def visit_gap_by_age_band(spark: SparkSession, folder: str, as_of: dt.date | str = BACKFILL_AS_OF) -> DataFrame:
    src = Sources(spark, folder)
    return analytics.visit_gap_by_age_band(src.invoices(), src["client"], as_of)


def client_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.client_top_products(Sources(spark, folder).sales_lines())


def product_penetration(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_penetration(Sources(spark, folder).sales_lines())


def dormant_products(spark: SparkSession, folder: str, as_of: dt.date | str = BACKFILL_AS_OF, days: int = 90) -> DataFrame:
    src = Sources(spark, folder)
    return analytics.dormant_products(src["product"], src.sales_lines(), as_of, days)


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return analytics.basket_size_distribution(src.invoices(), src.lines())


def late_arrival_days(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.late_arrival_days(Sources(spark, folder).invoices())


def combo_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return analytics.combo_daily_sales(src.sales_lines(), src["combo"], src["combo_product"])


def sales_by_age_band(spark: SparkSession, folder: str, as_of: dt.date | str = BACKFILL_AS_OF) -> DataFrame:
    src = Sources(spark, folder)
    return analytics.sales_by_age_band(src.sales_lines(), src["client"], as_of)


def sales_calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_calendar_rollup(Sources(spark, folder).sales_lines())


def _daily(spark: SparkSession, folder: str) -> tuple[Sources, DataFrame]:
    src = Sources(spark, folder)
    return src, sales.daily_product_sales(src["invoice_line"], src.invoices(), src["product"])


def top_products_by_month(spark: SparkSession, folder: str) -> DataFrame:
    src, daily = _daily(spark, folder)
    return analytics.top_products_by_month(daily, src["product"])


def weekday_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.weekday_sales_profile(Sources(spark, folder).sales_lines())


def top_products_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_products_by_day(_daily(spark, folder)[1])


def top_clients_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_clients_by_spend(Sources(spark, folder).sales_lines())


def product_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_running_totals(_daily(spark, folder)[1])


def product_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_moving_average(_daily(spark, folder)[1])


def discount_share_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.discount_share_by_product(Sources(spark, folder).sales_lines())


def price_deviation_by_product(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return analytics.price_deviation_by_product(src.lines(), src["product"])


def negative_net_lines(spark: SparkSession, folder: str) -> DataFrame:
    return dedup(analytics.negative_net_lines(Sources(spark, folder)["invoice_line"]))


def branch_region_sales(spark: SparkSession, folder: str, seed: int = loads.DEFAULT_SEED) -> DataFrame:
    """Daily sales per branch and region, with the branch each (day, product) gets in the daily fact."""
    src, daily = _daily(spark, folder)
    return analytics.branch_region_sales(loads.assign_branch(daily, src["branch"], seed), src["branch"])


# ---------------------------------------------------------------- mining
def product_pair_counts(spark: SparkSession, folder: str, min_invoices: int = 10) -> DataFrame:
    return mining.product_pair_counts(Sources(spark, folder).sales_lines(), min_invoices)


def frequent_product_sets(spark: SparkSession, folder: str, min_support: float = 0.005) -> DataFrame:
    return mining.frequent_product_sets(Sources(spark, folder).sales_lines(), min_support)


def product_association_rules(
    spark: SparkSession, folder: str, min_support: float = 0.005, min_confidence: float = 0.2
) -> DataFrame:
    return mining.product_association_rules(Sources(spark, folder).sales_lines(), min_support, min_confidence)


def similar_products(spark: SparkSession, folder: str) -> DataFrame:
    """For each product the five others with the most similar set of buying clients."""
    sold = Sources(spark, folder).sales_lines().filter(F.col("client_id").isNotNull())
    return similar.similar_products(sold.select("client_id", "product_id"))


def recommend_products(spark: SparkSession, folder: str, cutoff: dt.date | str = dt.date(2026, 6, 1)) -> DataFrame:
    """Ten products for every client that they have never bought, from what was bought before ``cutoff``."""
    src = Sources(spark, folder)
    sold = src.sales_lines(F.col("invoice_date") < F.lit(as_date(cutoff)))
    return recommend.recommend_products(sold.select("client_id", "product_id", "invoice_date"), src["product"])


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """List prices with their periods, from month-end extracts, and how sales compare with the price in force."""
    src = Sources(spark, folder)
    dated = src.invoices().select(F.col("id").alias("invoice_id"), "invoice_date")
    lines = src.lines().filter(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
    sold = lines.withColumnRenamed("id", "line_id").join(dated, "invoice_id")
    wh = new_warehouse(spark, "prices")
    history.price_periods(history.month_end_prices(sold)).write.saveAsTable(wh.name("product_price"))
    return history.sales_at_list_price(wh.table("product_price"), sold)


def client_return_curve(spark: SparkSession, folder: str, as_of: dt.date | str = BACKFILL_AS_OF) -> DataFrame:
    """Chance that a client is back within n days of a visit, per age band."""
    src = Sources(spark, folder)
    return history.client_return_curve(src["invoice"], src["client"], as_of)


def discover_references(spark: SparkSession, folder: str, min_share: float = 0.9) -> DataFrame:
    """Columns of the source tables that refer to a key, found from their values."""
    return profile.discover_references(_operational(spark, folder), min_share)


def number_headroom(spark: SparkSession, folder: str) -> DataFrame:
    """How close prices, amounts, quantities and gaps come to the limits of their declared types."""
    src = Sources(spark, folder)
    money, whole = "9999999.99", "2147483647"
    totals = sales.invoice_line_totals(src["invoice_line"]).withColumnRenamed("invoice_id", "id")
    invoices = src.invoices().join(totals, "id", "left").select(F.coalesce("line_total", "total_amount").alias("total_amount"))
    amounts = dict.fromkeys(("net_amount", "discount_amount", "avg_unit_price"), money)
    units = src.sales_lines().filter("client_id is not null").groupBy("client_id", "product_id").agg(F.sum("quantity").alias("quantity_sold"))
    daily = sales.daily_product_sales(src["invoice_line"], src.invoices(), src["product"])
    parts = [
        ("product", src["product"].dropDuplicates(["id"]), {"price": "9999.99"}),
        ("invoice", invoices, {"total_amount": money}),
        ("invoice_line", src.lines(), {"unit_price": money, "discount": "99.99", "quantity": whole}),
        ("fact_visit", sales.visit_gaps(src["invoice"]), {"days_since_last_purchase": whole}),
        ("fact_daily_sales", daily, {"quantity_sold": whole, **amounts}),
        ("fact_client_product", units, {"quantity_sold": whole}),
    ]
    return reduce(DataFrame.unionByName, [profile.number_headroom(*part) for part in parts])


# ---------------------------------------------------------------- sketches
def active_clients_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate active clients of the last 7, 30 and 90 days on every date, from stored day summaries."""
    wh = new_warehouse(spark, "activity")
    loads.store_day_sketches(wh, Sources(spark, folder)["invoice"])
    return approx.active_clients(wh.table(loads.SKETCHES))


def approx_distinct_clients_daily(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_clients_daily(Sources(spark, folder)["invoice"])


def approx_invoice_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return approx.approx_invoice_total_quantiles(src["invoice_line"], src["invoice"])


def approx_heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_hitter_products(usable_lines(Sources(spark, folder).lines()))


def sample_invoices_by_month(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return approx.sample_invoices_by_month(Sources(spark, folder).invoices(), fraction, seed)


# ----------------------------------------------------------------- models
def next_visit_gap_model(spark: SparkSession, folder: str, cutoff: dt.date | str = dt.date(2026, 4, 1)) -> DataFrame:
    return models.next_visit_gap_model(Sources(spark, folder).invoices(), cutoff)


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    _, daily = _daily(spark, folder)
    return models.product_demand_forecast(daily, dt.date(2026, 6, 1), LAST_DAY)


def client_return_model(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return models.client_return_model(src.invoices(), src.sales_lines(), dt.date(2026, 1, 1), dt.date(2026, 3, 31))


def client_segments(spark: SparkSession, folder: str, as_of: dt.date | str = BACKFILL_AS_OF) -> DataFrame:
    src = Sources(spark, folder)
    return models.client_segments(src.invoices(), src.sales_lines(), as_of)


# ------------------------------------------------------------- generators
def generate_clients(
    spark: SparkSession, folder: str, n: int = 50, as_of: dt.date | str = BACKFILL_AS_OF, seed: int = 42
) -> DataFrame:
    """Sample clients named from the folder's name list."""
    src = Sources(spark, folder)
    clients = generate.generate_clients(spark, src["name_pool"], n, as_of, seed)
    wh = new_warehouse(spark, "generated")
    wh.replace("client", clients)
    return wh.table("client")


def generate_sources(
    spark: SparkSession,
    folder: str,
    products: int = 50,
    clients: int = 50,
    invoices: int = 50,
    lines: int = 200,
    as_of: dt.date | str = BACKFILL_AS_OF,
    seed: int = 42,
) -> DataFrame:
    """Six consistent sample tables of the given sizes, named from the folder's name list."""
    src = Sources(spark, folder)
    counts = {"products": products, "clients": clients, "invoices": invoices, "lines": lines}
    tables = generate.generate_sources(spark, src["name_pool"], as_of=as_of, seed=seed, **counts)
    out = f"{shared_dir(spark)}/generated-{uuid.uuid4().hex[:12]}"
    generate.write_sources(tables, out)
    written = Sources(spark, out)
    parts = [written[t].agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for t in tables]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# --------------------------------------------------------------- streams
def _feed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table as a stream; it may be one file or a folder of files."""
    return feeds.read_feed(spark, source_path(folder, table), table)


def stream_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    wh = new_warehouse(spark, "stream")
    return feeds.stream_line_dedup(_feed(spark, folder, "invoice_line"), wh, f"{wh.location}/_checkpoints/lines")


def stream_client_product_totals(spark: SparkSession, folder: str) -> DataFrame:
    wh = new_warehouse(spark, "stream")
    return feeds.stream_client_product_totals(
        _feed(spark, folder, "invoice_line"), Sources(spark, folder)["invoice"], wh, f"{wh.location}/_checkpoints/totals"
    )


def stream_visit_gaps(spark: SparkSession, folder: str) -> DataFrame:
    wh = new_warehouse(spark, "stream")
    return feeds.stream_visit_gaps(_feed(spark, folder, "invoice"), wh, f"{wh.location}/_checkpoints/visits")


def stream_arrivals_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    wh = new_warehouse(spark, "stream")
    return feeds.stream_arrivals_by_hour(
        _feed(spark, folder, "invoice_line"), Sources(spark, folder)["invoice"], wh, f"{wh.location}/_checkpoints/hours"
    )


def stream_daily_refresh(spark: SparkSession, folder: str, as_of: dt.date | str = STREAM_AS_OF) -> DataFrame:
    wh = new_warehouse(spark, "stream")
    return feeds.stream_daily_refresh(
        _feed(spark, folder, "invoice"), Sources(spark, folder), wh, f"{wh.location}/_checkpoints/refresh", as_date(as_of)
    )


def create_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Declare the thirteen tables of a warehouse, empty, and list their columns.

    One row per column: its place and declared type, the rows the table holds
    (0), and whether the folder's extract has the column with that type (null
    for tables that are not extracts).
    """
    wh = new_warehouse(spark)
    rows = []
    for table in sorted(DROP_ORDER):
        declared = wh.table(table)
        found = None
        if table in OPERATIONAL_TABLES:
            # extracts store times without a zone, which the declared type reads as well
            extract = spark.read.parquet(source_path(folder, table)).schema
            found = {f.name: f.dataType.simpleString().removesuffix("_ntz") for f in extract}
        size = declared.count()
        for place, f in enumerate(declared.schema, 1):
            same = None if found is None else found.get(f.name) == f.dataType.simpleString()
            rows.append((table, place, f.name, f.dataType.simpleString(), size, same))
    return spark.createDataFrame(
        rows, "table_name string, place int, column_name string, data_type string, row_count bigint, in_extract boolean"
    )


# ------------------------------------------------------------ reference SQL
def reference_sql() -> dict[str, str]:
    """DuckDB statements that state what some jobs return, keyed by job name.

    They read the source tables as views named after them, and serve as
    independent checks of the Spark plans.
    """
    from importlib import resources

    folder = resources.files("salesstar.plans").joinpath("sql")
    return {p.name[: -len(".sql")]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
