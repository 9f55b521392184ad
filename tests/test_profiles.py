"""Reference discovery, activity sketches, similar products and nightly loads, beyond what their SQL covers."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salesstar.operators import approx
from salesstar.plans import jobs, loads, nightly
from salesstar.sources.schemas import FOREIGN_KEYS
from salesstar.sources.tables import Sources
from tests.conftest import data_dir
from tests.test_clients import stop_at


def test_declared_references_are_found_from_the_values_alone(spark):
    src = Sources(spark, data_dir("sf0.01"))
    found = {(r.child_table, r.child_column): r for r in jobs.discover_references(spark, data_dir("sf0.01")).collect()}
    for child, column, parent, key in FOREIGN_KEYS:
        r = found[child, column]
        assert (r.parent_table, r.parent_column) == (parent, key)
        rows = src[child].distinct().filter(F.col(column).isNotNull())
        broken = rows.join(src[parent].select(F.col(key).alias(column)), column, "left_anti")
        assert (r.child_rows, r.missing_rows, r.missing_values) == (rows.count(), broken.count(), broken.select(column).distinct().count())


def test_activity_estimates_stay_within_five_percent_and_days_can_be_reloaded(spark):
    invoices = Sources(spark, data_dir("sf0.01"))["invoice"]
    wh = jobs.new_warehouse(spark, "activity")
    day = dt.date(2026, 2, 3)
    loads.store_day_sketches(wh, invoices.filter((F.col("invoice_date") != day) | (F.col("id") % 2 == 0)))
    loads.store_day_sketches(wh, invoices.filter(F.col("invoice_date") == day))
    clients = defaultdict(set)
    for r in invoices.filter("client_id is not null").select("invoice_date", "client_id").distinct().collect():
        clients[r.invoice_date].add(r.client_id)
    got = approx.active_clients(wh.table(loads.SKETCHES)).collect()
    assert len(got) == 3 * ((max(clients) - min(clients)).days + 1)
    for r in got:
        end = dt.datetime.strptime(str(r.date_id), "%Y%m%d").date()
        exact = len(set().union(*(clients.get(end - dt.timedelta(days=i), set()) for i in range(r.days))))
        assert abs(r.clients_estimate - exact) <= 0.05 * exact


FACTS = ("fact_visit", "fact_daily_sales", "fact_client_product")


def content(wh, table, *without):
    return Counter(map(str, wh.table(table).drop(*without).collect()))


def test_nightly_loads_survive_a_stop_a_missed_night_and_a_repeat(spark, monkeypatch):
    src = Sources(spark, data_dir("sf0.001"))
    wh = jobs.new_warehouse(spark, "nightly")
    nightly.start_nightly_loads(wh, src, jobs.FIRST_DAY, "2026-03-08")
    before = {t: {r.id: r for r in wh.table(t).collect()} for t in FACTS}
    stop_at(monkeypatch, wh, "upsert_table", "fact_client_product")
    with pytest.raises(KeyboardInterrupt):
        nightly.nightly_load(wh, src, "2026-03-09")
    nightly.nightly_load(wh, src, "2026-03-11")
    stop_at(monkeypatch, wh, "append", nightly.RUNS)  # all but the mark that the run is done
    with pytest.raises(KeyboardInterrupt):
        nightly.nightly_load(wh, src, "2026-03-12")
    nightly.nightly_load(wh, src, "2026-03-12")
    once = {t: content(wh, t) for t in FACTS}
    again = nightly.nightly_load(wh, src, "2026-03-12")
    assert not any(list(vars(again).values())[1:])
    assert once == {t: content(wh, t) for t in FACTS}
    whole = jobs.new_warehouse(spark, "whole")
    loads.backfill_range(whole, nightly.known_at(src, dt.date(2026, 3, 12)), jobs.FIRST_DAY, "2026-03-11", "2026-03-12")
    for table in (*FACTS, "dim_client", "dim_product", "dim_date", "dim_branch"):
        ids = ("id",) if table in FACTS else ()
        assert content(wh, table, *ids) == content(whole, table, *ids), table
    keys = {"fact_visit": ["client_id", "date_id"], "fact_daily_sales": ["date_id", "product_id", "branch_id"], "fact_client_product": ["client_id", "product_id"]}
    for table, rows in before.items():
        now = {r.id: [r[k] for k in keys[table]] for r in wh.table(table).collect()}
        assert all(now[i] == [r[k] for k in keys[table]] for i, r in rows.items())


def test_the_first_night_adds_its_lines_to_the_totals_instead_of_recounting_them(spark):
    src = Sources(spark, data_dir("sf0.001"))
    wh = jobs.new_warehouse(spark, "nightly")
    nightly.start_nightly_loads(wh, src, jobs.FIRST_DAY, "2026-03-08")
    assert wh.note("fact_client_product", nightly.COUNTED) == "20260308"


def test_one_sale_day_is_read_from_its_own_partitions(spark):
    src = Sources(spark, data_dir("sf0.001"))
    wh = jobs.new_warehouse(spark, "nightly")
    nightly.start_nightly_loads(wh, src, jobs.FIRST_DAY, "2026-03-08")
    day = wh.table(nightly.DATED).filter("date_id = 20260214")
    files = day.select("_metadata.file_path").distinct().collect()
    assert files and all("date_id=20260214" in r[0] for r in files)
    assert len(day.inputFiles()) >= 1
    assert "PartitionFilters: [isnotnull(date_id" in day._jdf.queryExecution().toString()
