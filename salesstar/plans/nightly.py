"""Nightly loads that read what arrived since the last one, not all history.

Lines carry no sale date, and some arrive before their invoice.  So each run
joins the new lines, and those still waiting, with the invoices, and stores
the complete ones in ``dated_line``, partitioned by sale date and run.  A sale
day is then one set of partitions, however old its lines are, and what a run
added to the client-product totals is in its own partitions.

A run repairs every earlier sale date that something new touches, and leaves
the others as they are.  ``nightly_run`` lists the finished runs.  All that an
unfinished run wrote is replaced when it is started again, or dropped when a
later one is.
"""

from __future__ import annotations

import contextlib
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.functions.expressions import as_date, date_id, date_key
from salesstar.operators import sales
from salesstar.plans import loads
from salesstar.plans.warehouse import Warehouse
from salesstar.sources.tables import Sources, dedup, matching, usable_lines

START = dt.time(1, 0)
DATED, WAITING, RUNS = "dated_line", "waiting_line", "nightly_run"
COUNTED = "nightly.counted"  # note on the totals: the run whose lines they include

_LINE = "line_id bigint, invoice_id bigint, product_id bigint, quantity int, unit_price decimal(9,2), discount decimal(4,2)"


def known_at(src: Sources, run: dt.date) -> Sources:
    """The sources as they were when the run of that date started."""
    before = F.col("recorded_at") < F.lit(dt.datetime.combine(run, START))
    return src.with_tables(invoice=src["invoice"].filter(before), invoice_line=src["invoice_line"].filter(before))


@dataclass(frozen=True)
class Changes:
    """What one run changed in the facts."""

    run_date: dt.date
    visits_added: int
    gaps_changed: int
    sales_added: int
    sales_changed: int
    net_change: object
    totals_changed: int


def start_nightly_loads(wh: Warehouse, src: Sources, first_day: dt.date | str, run: dt.date | str) -> None:
    """Fill the warehouse as of the run of that date; later runs continue from there."""
    run = as_date(run)
    then = known_at(src, run)
    wh.create()
    _create_tables(wh)
    _date_lines(wh, then, date_key(run), None)
    sold = wh.table(DATED).filter(F.col("run") == date_key(run))
    loads.backfill_range(wh, then, first_day, run - dt.timedelta(days=1), run, sold=sold, note=(COUNTED, str(date_key(run))))
    wh.append(RUNS, wh.spark.createDataFrame([(date_key(run),)], "run bigint"))


def _create_tables(wh: Warehouse) -> None:
    dated = f"{_LINE}, net decimal(18,2), invoice_date date, client_id bigint, date_id bigint, run bigint"
    for table, columns in ((DATED, f"{dated}) USING parquet PARTITIONED BY (date_id, run"), (WAITING, f"{_LINE}, run bigint) USING parquet PARTITIONED BY (run")):
        wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.name(table)} ({columns})")
    wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.name(RUNS)} (run bigint) USING parquet")


def _since(run: int) -> dt.datetime:
    return dt.datetime.combine(dt.date(run // 10000, run // 100 % 100, run % 100), START)


def _drop_runs(wh: Warehouse, table: str, runs) -> None:
    """Drop the partitions of the runs that meet a condition."""
    parts = [c for c in ("date_id", "run") if c in wh.columns(table)]
    for r in wh.table(table).filter(runs).select(*parts).distinct().collect():
        spec = ", ".join(f"{c} = {r[c]}" for c in parts)
        wh.spark.sql(f"ALTER TABLE {wh.name(table)} DROP IF EXISTS PARTITION ({spec})")
    wh.refresh(table)


def _date_lines(wh: Warehouse, then: Sources, run: int, previous: int | None) -> None:
    """Store the lines that this run is the first to know the invoice of, and those that go on waiting."""
    lines = usable_lines(then["invoice_line"]).filter("invoice_id is not null")
    if previous is not None:
        lines = lines.filter(F.col("recorded_at") >= F.lit(_since(previous)))
    lines = dedup(lines).withColumnRenamed("id", "line_id").select(*[c.split()[0] for c in _LINE.split(", ")])
    if previous is not None:
        lines = lines.unionByName(wh.table(WAITING).filter(F.col("run") == previous).drop("run"))
    invoices = then["invoice"].select(F.col("id").alias("invoice_id"), "invoice_date", "client_id", F.lit(True).alias("known"))
    net = sales.line_net(F.col("quantity"), F.col("unit_price"), F.col("discount")).alias("net")
    with contextlib.ExitStack() as stages:
        if previous is not None:  # few lines, so only the invoices that they name are looked at
            lines = stages.enter_context(wh.stage("arrived_lines", lines))
            invoices = matching(invoices, lines, ["invoice_id"])
        joined = lines.join(invoices.dropDuplicates(["invoice_id"]), "invoice_id", "left")
        joined = joined.select("*", net, date_id(F.col("invoice_date")).alias("date_id"), F.lit(run).cast("bigint").alias("run"))
        staged = stages.enter_context(wh.stage("new_lines", joined))
        stages.enter_context(wh._dynamic_overwrite())
        for table, rows in ((DATED, staged.filter("known")), (WAITING, staged.filter("known is null"))):
            rows = rows.select(*wh.columns(table)).hint("rebalance", "date_id" if table == DATED else "run")
            rows.write.insertInto(wh.name(table), overwrite=True)
            wh.refresh(table)


def nightly_load(wh: Warehouse, src: Sources, run: dt.date | str, seed: int = loads.DEFAULT_SEED) -> Changes:
    """Bring the warehouse to the state of the night of ``run``: sales up to the day before, as known at one o'clock.

    Reads the invoices and lines that arrived since the last finished run, the
    sale days they touch, and the visits of their clients.  Repeating the last
    run changes nothing.
    """
    run = as_date(run)
    key, last = date_key(run), run - dt.timedelta(days=1)
    then = known_at(src, run)
    runs = {r["run"] for r in wh.table(RUNS).collect()}
    previous = max((r for r in runs if r < key), default=None)
    if previous is None or max(runs) > key:
        raise ValueError(f"the warehouse holds no run before {run}, or a later one")
    for table in (DATED, WAITING):
        _drop_runs(wh, table, (F.col("run") > previous) & (F.col("run") != key))  # left by a run that never ended
    _date_lines(wh, then, key, previous)
    loads.load_dimensions(wh, then, loads.date_range(wh.spark, _since(previous).date(), last), run)

    # A sale made after midnight can be recorded before the run of its own date, which does not load that date yet.
    recent = (F.col("recorded_at") >= F.lit(_since(previous))) | (F.col("invoice_date") >= F.lit(_since(previous).date()))
    arrived = then["invoice"].filter(recent & F.col("client_id").isNotNull() & (F.col("invoice_date") <= F.lit(last)))
    arrived = arrived.select("client_id", date_id(F.col("invoice_date")).alias("date_id")).distinct()
    with (
        wh.stage("arrived_visits", arrived) as arrived,
        wh.stage("changed_visits", loads.changed_visits(wh.table("fact_visit"), arrived)) as visits,
    ):
        seen = visits.agg(F.count_if(~F.col("known")).alias("added"), F.count_if("known").alias("changed")).first()
        loads.fact_visit_upsert(wh, visits)

    added, changed, net = _load_sales(wh, then, key, previous, last, seed)
    return_value = Changes(run, seen["added"], seen["changed"], added, changed, net, _load_totals(wh, then, key, previous))
    if key not in runs:
        wh.append(RUNS, wh.spark.createDataFrame([(key,)], "run bigint"))
    _drop_runs(wh, WAITING, F.col("run") < previous)
    return return_value


def _load_sales(wh: Warehouse, then: Sources, run: int, previous: int, last: dt.date, seed: int) -> tuple:
    """Replace the sale days that have new lines; returns rows added and changed, and the change in net sales."""
    dated = wh.table(DATED)
    touched = {r[0] for r in dated.filter(F.col("run") == run).select("date_id").distinct().collect()}
    since = _since(previous).date()
    touched |= {date_key(since + dt.timedelta(days=i)) for i in range((last - since).days + 1)}
    days = sorted(d for d in touched if d <= date_key(last))
    measures = ["quantity_sold", "net_amount", "discount_amount", "avg_unit_price"]
    own = wh.table("fact_daily_sales").filter(F.col("date_id").isin(days)).select("date_id", "product_id", *measures)
    with wh.stage("sales_before", own) as before:
        daily = sales.daily_sales_of(dated.filter(F.col("date_id").isin(days)).drop("date_id"), then["product"])
        loads.replace_daily_sales(wh, daily, then["branch"], days, seed)
        after = wh.table("fact_daily_sales").filter(F.col("date_id").isin(days))
        both = after.alias("a").join(before.alias("b"), ["date_id", "product_id"], "full")
        same = F.lit(True)
        for m in measures:
            same &= F.col(f"a.{m}").eqNullSafe(F.col(f"b.{m}"))
        known = F.col("b.quantity_sold").isNotNull()
        return tuple(
            both.agg(
                F.count_if(~known),
                F.count_if(known & ~same),
                F.sum(F.coalesce("a.net_amount", F.lit(0)) - F.coalesce("b.net_amount", F.lit(0))).cast("decimal(18,2)"),
            ).first()
        )


def _load_totals(wh: Warehouse, then: Sources, run: int, previous: int) -> int:
    """Bring the client-product totals up to this run; returns how many are new or changed.

    Totals that include the lines of the run before get this run's lines
    added.  The run is noted on the new version of the table, so no line
    counts twice, wherever a run stops.  Totals of unknown state are recounted.
    """
    fact = "fact_client_product"
    counted = wh.note(fact, COUNTED)
    if counted == str(run):
        return 0
    keys = ["client_id", "product_id"]
    old = wh.table(fact).select(*keys, F.col("quantity_sold").alias("old"))
    lines = wh.table(DATED).filter("client_id is not null")
    if counted == str(previous):
        lines = lines.filter(F.col("run") == run)
        old = matching(old, lines, keys)  # the other totals stay as they are
    units = lines.groupBy(*keys).agg(F.sum("quantity").alias("units")).join(old, keys, "left")
    if counted == str(previous):
        units = units.withColumn("units", F.col("units") + F.coalesce("old", F.lit(0)))
    changed = units.filter(~F.col("units").eqNullSafe(F.col("old")))
    with wh.stage("changed_totals", changed.select(*keys, F.col("units").cast("int").alias("quantity_sold"))) as staged:
        wh.upsert_table(fact, staged, keys, ["quantity_sold"], note=(COUNTED, str(run)), detached=True)
        return staged.count()
