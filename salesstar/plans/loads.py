"""Warehouse load jobs: the dimensions, the three facts, a day, a range and repairs.

Every job takes its dates explicitly; only the outermost nightly call may
default to the clock.  All of them are re-runnable: loading the same day
twice leaves every table, surrogate ids and branches included, unchanged.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesstar.functions.expressions import (
    age_band,
    as_date,
    date_id,
    date_key,
    day_name,
    draw,
    month_name,
)
from salesstar.operators import approx, constraints, sales
from salesstar.operators.merge import insert_if_absent, upsert
from salesstar.plans.warehouse import Warehouse, archive_of, to_join
from salesstar.sources import tables as source_tables
from salesstar.sources.schemas import PRIMARY_KEYS
from salesstar.sources.tables import Sources

DEFAULT_SEED = 42
SKETCHES = "client_day_sketch"
DAY_FACTS = ("fact_visit", "fact_daily_sales")  # kept by sale day, so that old days can be archived


# ------------------------------------------------------------------ dimensions
def calendar_rows(dates: DataFrame, column: str = "calendar_date") -> DataFrame:
    """Calendar attributes of each date: day, month, year, names and weekday (Sunday 1)."""
    d = F.col(column)
    return dates.select(
        date_id(d).alias("id"),
        d.alias("calendar_date"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        day_name(d).alias("day_name"),
        month_name(d).alias("month_name"),
        F.dayofweek(d).alias("day_of_week"),
    )


def date_range(spark, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per date from ``start`` to ``end`` inclusive (column calendar_date)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)))).alias("calendar_date")
    )


def dim_date_load(wh: Warehouse, dates: DataFrame) -> None:
    """Add a calendar row for each date not yet in dim_date (even a day without sales)."""
    rows = calendar_rows(dates.select("calendar_date").distinct())
    wh.append("dim_date", insert_if_absent(wh.table("dim_date"), rows, ["id"]))


def dim_branch_load(wh: Warehouse, branches: DataFrame) -> None:
    """Append branches whose id is missing; an id already present keeps its values."""
    rows = branches.select("id", "city", "state", "region", "country")
    wh.append("dim_branch", insert_if_absent(wh.table("dim_branch"), rows, ["id"]))


def client_dimension_rows(client: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Client rows without email, with the age band measured on ``as_of``."""
    return client.select(
        "id", "name", "sex", "birth_date", age_band(F.col("birth_date"), F.lit(as_date(as_of))).alias("age_band")
    )


def dim_client_load(wh: Warehouse, client: DataFrame, as_of: dt.date | str) -> None:
    """Type-1 upsert of every client; bands are re-measured on every run."""
    rows = client_dimension_rows(client, as_of)
    merged = upsert(wh.table("dim_client"), rows, ["id"], ["name", "sex", "birth_date", "age_band"], keep=())
    wh.replace("dim_client", merged, ["id"], check_unique=True)


def dim_product_load(wh: Warehouse, product: DataFrame) -> None:
    """Type-1 upsert of every product name; the list price is not kept."""
    merged = upsert(wh.table("dim_product"), product.select("id", "name"), ["id"], ["name"], keep=())
    wh.replace("dim_product", merged, ["id"], check_unique=True)


# ----------------------------------------------------------------------- facts
def fact_visit_upsert(wh: Warehouse, visits: DataFrame, days: Sequence[int] | None = None) -> None:
    """Upsert visit rows on (client_id, date_id); ids of known visits are kept."""
    wh.upsert_partitions(
        "fact_visit",
        visits.select("client_id", "date_id", "days_since_last_purchase"),
        ["client_id", "date_id"],
        ["days_since_last_purchase"],
        days=days,
    )


def changed_visits(fact: DataFrame, arrived: DataFrame) -> DataFrame:
    """Visits that ``arrived`` (client_id, date_id) adds to the stored ones, and stored ones whose gap it changes.

    Only the arrived clients' stored visits are used, and no others move.  Columns: client_id,
    date_id, days_since_last_purchase, known (whether the visit was stored).
    """
    stored = source_tables.matching(fact, arrived, ["client_id"])
    dates = stored.select("client_id", "date_id").unionByName(arrived).distinct()
    as_invoices = dates.select("client_id", F.to_date(F.col("date_id").cast("string"), "yyyyMMdd").alias("invoice_date"))
    gap = F.col("n.days_since_last_purchase")
    return (
        sales.visit_gaps(as_invoices)
        .alias("n")
        .join(stored.alias("o"), ["client_id", "date_id"], "left")
        .filter(F.col("o.id").isNull() | ~gap.eqNullSafe(F.col("o.days_since_last_purchase")))
        .select("client_id", "date_id", gap.alias("days_since_last_purchase"), F.col("o.id").isNotNull().alias("known"))
    )


def fact_visit_load(wh: Warehouse, src: Sources, day: dt.date | str) -> None:
    """One visit per client invoiced on ``day``, with days since the previous purchase date."""
    fact_visit_upsert(wh, sales.visit_gaps_for_day(src["invoice"], day), days=[date_key(day)])


def assign_branch(rows: DataFrame, branches: DataFrame, seed: int) -> DataFrame:
    """Attach a branch id drawn from (seed, date_id, product_id).

    No source records a branch, so the branch is synthetic.  The draw is a
    hash, so it is the same on every re-run and at any partitioning.  The
    branch list is a fixed handful of rows; it is numbered once and
    broadcast.
    """
    numbered = branches.select(
        F.col("id").alias("branch_id"), (F.row_number().over(Window.orderBy("id")) - 1).alias("_slot")
    )
    n = branches.count()
    if n == 0:
        raise ValueError("the branch list is empty")
    picked = rows.withColumn("_slot", draw(n, seed, "branch", F.col("date_id"), F.col("product_id")))
    return picked.join(F.broadcast(numbered), "_slot").drop("_slot")


def fact_daily_sales_replace(
    wh: Warehouse,
    src: Sources,
    invoices: DataFrame,
    days: Sequence[int],
    seed: int = DEFAULT_SEED,
) -> None:
    """Replace the daily product sales of ``days`` from ``invoices`` (already restricted to them).

    Days that end without lines end with no rows.  Rows are computed,
    staged and checked before any day is replaced; a (date, product) that
    was already loaded keeps its id and its branch.
    """
    daily = sales.daily_product_sales(src["invoice_line"], invoices, src["product"])
    replace_daily_sales(wh, daily, src["branch"], days, seed)


def replace_daily_sales(
    wh: Warehouse, daily: DataFrame, branches: DataFrame, days: Sequence[int], seed: int = DEFAULT_SEED
) -> None:
    """Replace the given ``days`` of fact_daily_sales by the rows of ``daily``."""
    with_branch = assign_branch(daily.drop("invoice_date"), branches, seed)
    current = wh.table("fact_daily_sales")
    start = wh.last_id("fact_daily_sales")
    old = current.filter(F.col("date_id").isin(list(days))).select(
        "date_id", "product_id", "id", F.col("branch_id").alias("old_branch")
    )
    keyed = with_branch.join(to_join(old), ["date_id", "product_id"], "left")
    keyed = keyed.withColumn("branch_id", F.coalesce("old_branch", "branch_id")).drop("old_branch")
    with wh.stage("fact_daily_sales_rows", keyed) as staged:
        wh.replace_partitions(
            "fact_daily_sales",
            wh.with_ids(staged, ["date_id", "product_id"], start),
            ["date_id", "product_id"],
            clear=days,
            detached=True,
        )


def fact_daily_sales_load(wh: Warehouse, src: Sources, day: dt.date | str, seed: int = DEFAULT_SEED) -> None:
    """Replace one day's per-product sales."""
    invoices = src.invoices(F.col("invoice_date") == F.lit(as_date(day)))
    fact_daily_sales_replace(wh, src, invoices, [date_key(day)], seed)


def fact_client_product_load(
    wh: Warehouse, src: Sources, sold: DataFrame | None = None, note: tuple[str, str] | None = None
) -> None:
    """Upsert all-history units per client and product: totals are replaced, never added to.

    ``sold`` and ``note`` are those of :func:`backfill_range`.
    """
    units = sales.client_product_units(src["invoice_line"], src.invoices()) if sold is None else sales.client_units_of(sold)
    wh.upsert_table("fact_client_product", units, ["client_id", "product_id"], ["quantity_sold"], note=note)


# --------------------------------------------------------------- whole loads
def load_dimensions(wh: Warehouse, src: Sources, dates: DataFrame, as_of: dt.date | str) -> None:
    dim_date_load(wh, dates)
    load_undated_dimensions(wh, src, as_of)


def warehouse_load_day(
    wh: Warehouse,
    src: Sources,
    day: dt.date | str,
    as_of: dt.date | str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Load one sale day: four dimensions, then the visit, daily-sales and client-product facts.

    ``as_of`` (the run date, default the day after) is when ages are
    measured.  Returns the per-table summary after the load.
    """
    day = as_date(day)
    as_of = as_date(as_of) if as_of is not None else day + dt.timedelta(days=1)
    wh.create()
    load_dimensions(wh, src, date_range(wh.spark, day, day), as_of)
    fact_visit_load(wh, src, day)
    fact_daily_sales_load(wh, src, day, seed)
    fact_client_product_load(wh, src)
    return wh.summary()


def load_previous_day(
    wh: Warehouse,
    src: Sources,
    run_date: dt.date | str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Nightly entry point: load the day before ``run_date`` (default today), ages on ``run_date``."""
    run = as_date(run_date) if run_date is not None else dt.date.today()
    return warehouse_load_day(wh, src, run - dt.timedelta(days=1), run, seed)


def _days(start: dt.date, end: dt.date) -> list[int]:
    return [date_key(start + dt.timedelta(days=i)) for i in range((end - start).days + 1)]


def backfill_range(
    wh: Warehouse,
    src: Sources,
    start: dt.date | str,
    end: dt.date | str,
    as_of: dt.date | str,
    seed: int = DEFAULT_SEED,
    sold: DataFrame | None = None,
    note: tuple[str, str] | None = None,
) -> DataFrame:
    """Load every date from ``start`` to ``end`` in one pass.

    Equal to loading each date on its own (surrogate ids aside): gaps see
    invoices dated before ``start`` as history, and each requested day of
    daily sales is replaced, emptied days included.

    ``sold`` are the sales lines of ``src`` if they are stored with their
    invoice's date and client, so that they need not be joined again.  A
    ``note`` is kept with the client-product totals.
    """
    start, end = as_date(start), as_date(end)
    days = _days(start, end)
    wh.create()
    load_dimensions(wh, src, date_range(wh.spark, start, end), as_of)
    history = src["invoice"].filter(F.col("invoice_date") <= F.lit(end))
    gaps = sales.visit_gaps(history, history.count() // source_tables.LINES_PER_TASK)
    fact_visit_upsert(wh, gaps.filter(F.col("invoice_date") >= F.lit(start)), days=days)
    in_range = F.col("invoice_date").between(F.lit(start), F.lit(end))
    if sold is None:
        fact_daily_sales_replace(wh, src, src.invoices(in_range), days, seed)
    else:
        stored = sold.filter(F.col("date_id").between(days[0], days[-1])).drop("date_id")
        replace_daily_sales(wh, sales.daily_sales_of(stored, src["product"]), src["branch"], days, seed)
    fact_client_product_load(wh, src, sold, note)
    return wh.summary()


def load_undated_dimensions(wh: Warehouse, src: Sources, as_of: dt.date | str) -> None:
    """Branches, clients and products: the dimensions that are loaded whole, whatever the day."""
    dim_branch_load(wh, src["branch"])
    dim_client_load(wh, src["client"], as_of)
    dim_product_load(wh, src["product"])


def reload_days(
    wh: Warehouse,
    src: Sources,
    arrived: DataFrame,
    as_of: dt.date | str,
    seed: int = DEFAULT_SEED,
) -> list[int]:
    """Reload all that newly ``arrived`` invoices touch: dimensions, their sale days, and client-product totals.

    ``src`` must already contain the arrived invoices.  Returns the touched day keys.
    """
    wh.create()
    load_undated_dimensions(wh, src, as_of)
    days = reload_day_facts(wh, src, arrived, seed)
    if days:
        fact_client_product_load(wh, src)
    return days


def reload_day_facts(wh: Warehouse, src: Sources, arrived: DataFrame, seed: int = DEFAULT_SEED) -> list[int]:
    """Reload the sale days that newly ``arrived`` invoices touch, and repair visit gaps.

    Archived days that are touched return to the facts first.
    Touched days get their calendar row, visits and daily sales recomputed;
    every visit of an affected client whose gap changed (the next visit after
    a newly filled date) is corrected.  Tables that are only kept whole are
    left alone.  Returns the touched day keys.
    """
    touched = arrived.filter(F.col("invoice_date").isNotNull()).select("invoice_date").distinct()
    days = sorted(r[0] for r in touched.select(date_id(F.col("invoice_date"))).collect())
    if not days:
        return []
    restore_archived_days(wh, F.col("date_id").isin(days))
    day_dates = [dt.date(d // 10000, d // 100 % 100, d % 100) for d in days]
    # The touched days are a handful of calendar dates; building them on the
    # warehouse's own session keeps a streaming batch's session out of the writes.
    dates = wh.spark.createDataFrame([(d,) for d in day_dates], "calendar_date date")
    dim_date_load(wh, dates)

    invoices = src["invoice"]
    # Every client invoiced on a touched day: the newly arrived ones and the
    # day's other visitors, so that each touched day is reloaded whole.
    affected = (
        invoices.filter(F.col("invoice_date").isin(day_dates) & F.col("client_id").isNotNull())
        .select("client_id")
        .distinct()
    )
    recomputed = sales.visit_gaps(invoices.join(affected, "client_id", "left_semi"), invoices.count() // source_tables.LINES_PER_TASK)
    existing = wh.table("fact_visit").join(affected, "client_id", "left_semi")
    # Keep a recomputed visit if its day is being reloaded, or if the visit is
    # already loaded and its gap is now different.
    changed = (
        recomputed.alias("n")
        .join(existing.alias("o"), ["client_id", "date_id"], "left")
        .filter(
            F.col("n.date_id").isin(days)
            | (F.col("o.id").isNotNull() & ~F.col("n.days_since_last_purchase").eqNullSafe(F.col("o.days_since_last_purchase")))
        )
        .select("client_id", "date_id", F.col("n.days_since_last_purchase").alias("days_since_last_purchase"))
    )
    fact_visit_upsert(wh, changed)

    fact_daily_sales_replace(wh, src, src.invoices(F.col("invoice_date").isin(day_dates)), days, seed)
    return days


# ------------------------------------------------------- sources and archives
def load_source_tables(wh: Warehouse, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Store the rows that break no declared rule; the others go to ``quarantine_<table>`` with their faults.

    Returns rows read, copies, refused and stored per table.
    """

    def keep(table: str, rows: DataFrame) -> DataFrame:
        rows.write.saveAsTable(wh.name(f"judged_{table}"))
        return wh.table(f"judged_{table}")

    parts = []
    own, parent = F.size("own_faults") > 0, F.col("parent_fault")
    for table, rows in constraints.judged_rows(tables, keep).items():
        store_valid(wh, table, rows.filter(~own & ~parent).drop("own_faults", "parent_fault"))
        rows.filter(own | parent).write.saveAsTable(wh.name(f"quarantine_{table}"))
        read = tables[table].count()
        counts = rows.agg(
            F.lit(table).alias("table_name"),
            F.lit(read).cast("bigint").alias("rows_read"),
            (F.lit(read) - F.count(F.lit(1))).alias("copies"),
            F.count_if(own).alias("own_faults"),
            F.count_if(~own & parent).alias("parent_faults"),
            F.count_if(~own & ~parent).alias("rows_stored"),
        )
        parts.append(counts)
    return reduce(DataFrame.unionByName, parts)


def store_valid(wh: Warehouse, table: str, rows: DataFrame) -> None:
    """Replace a source table; a null in a required column or a repeated key stops the load and changes nothing."""
    wh.replace(table, rows, PRIMARY_KEYS[table], check_unique=True, required=constraints.required_columns(table))


def archive_old_facts(wh: Warehouse, keep_from: dt.date | str) -> DataFrame:
    """Move visits and daily sales dated before ``keep_from`` to ``archive_<fact>``.

    Days are first copied, replacing what an interrupted run may have copied,
    and then deleted from the fact, so starting again loses and doubles nothing.
    Returns archived and live rows per fact and month.
    """
    parts = []
    for fact in DAY_FACTS:
        archive = archive_of(fact)
        if archive not in wh.tables():
            wh.spark.sql(f"CREATE TABLE {wh.name(archive)} LIKE {wh.name(fact)}")
        old = wh.table(fact).filter(F.col("date_id") < date_key(keep_from))
        days = [r["date_id"] for r in old.select("date_id").distinct().collect()]  # at most one per calendar day
        wh.copy_days(fact, archive, days)
        wh.delete_days(fact, days)
        both = wh.table(archive).withColumn("archived", F.lit(True)).unionByName(wh.table(fact).withColumn("archived", F.lit(False)))
        day = F.to_date(F.col("date_id").cast("string"), "yyyyMMdd")
        sales_fact = fact == "fact_daily_sales"
        parts.append(
            both.groupBy(F.lit(fact).alias("fact_name"), F.date_format(day, "yyyy-MM").alias("month")).agg(
                F.count_if("archived").alias("archived_rows"),
                F.count_if(~F.col("archived")).alias("live_rows"),
                (F.sum("quantity_sold") if sales_fact else F.lit(None)).cast("bigint").alias("quantity_total"),
                (F.sum("net_amount") if sales_fact else F.lit(None)).cast("decimal(18,2)").alias("net_total"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def restore_archived_days(wh: Warehouse, condition: Column | None = None) -> dict[str, list[int]]:
    """Move archived days back to their facts, ids and branches included: all, or those whose date_id meets ``condition``.

    Days are first copied and then deleted from the archive, so a stopped run
    can be started again.  Reload the days afterwards to take in what arrived
    while they were archived.  Returns the days moved per fact.
    """
    moved = {}
    for fact in DAY_FACTS:
        archive = archive_of(fact)
        if archive in wh.tables():
            kept = wh.table(archive) if condition is None else wh.table(archive).filter(condition)
            moved[fact] = [r["date_id"] for r in kept.select("date_id").distinct().collect()]  # at most one per calendar day
            wh.copy_days(archive, fact, moved[fact])
            wh.delete_days(archive, moved[fact])
    return moved


def store_day_sketches(wh: Warehouse, invoices: DataFrame) -> None:
    """Store a summary of the buying clients of every date in ``invoices``, replacing those dates' old ones.

    To reload some dates, pass all invoices of these dates.
    """
    table = wh.name(SKETCHES)
    wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (sketch binary, date_id bigint) USING parquet PARTITIONED BY (date_id)")
    with wh._dynamic_overwrite():
        approx.day_sketches(invoices).select("sketch", "date_id").repartition("date_id").write.insertInto(table, overwrite=True)
    wh.refresh(SKETCHES)
