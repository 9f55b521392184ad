"""Warehouse load properties: re-runs, backfills, repairs, surrogate keys and emptied days."""

from __future__ import annotations

import contextlib
import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from salesstar.plans import jobs, loads
from salesstar.plans.warehouse import Warehouse
from salesstar.session import shared_dir
from salesstar.sources import tables
from salesstar.sources.tables import Sources
from tests.conftest import data_dir


def fresh(spark) -> Warehouse:
    tag = uuid.uuid4().hex[:10]
    wh = Warehouse(spark, f"test_{tag}", location=f"{shared_dir(spark)}/test-{tag}")
    wh.create()
    return wh


def rows(df, drop=()):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


@pytest.fixture(scope="module")
def src(spark):
    return Sources(spark, data_dir("sf0.001"))


def test_rerun_leaves_every_table_unchanged(spark, src):
    wh = fresh(spark)
    day = dt.date(2026, 3, 14)
    loads.warehouse_load_day(wh, src, day)
    first = {t: rows(wh.table(t)) for t in ("dim_date", "dim_client", "fact_visit", "fact_daily_sales", "fact_client_product")}
    loads.warehouse_load_day(wh, src, day)
    for table, before in first.items():
        assert rows(wh.table(table)) == before, table


def test_backfill_equals_day_by_day_loads(spark, src):
    start, end = dt.date(2026, 3, 9), dt.date(2026, 3, 15)
    by_range = fresh(spark)
    loads.backfill_range(by_range, src, start, end, end + dt.timedelta(days=1))
    by_day = fresh(spark)
    days = [start + dt.timedelta(days=i) for i in range(7)]
    for day in reversed(days):
        loads.warehouse_load_day(by_day, src, day, end + dt.timedelta(days=1))
    for table in ("fact_visit", "fact_daily_sales", "fact_client_product"):
        assert rows(by_range.table(table), ["id"]) == rows(by_day.table(table), ["id"]), table
    assert rows(by_range.table("dim_date")) == rows(by_day.table("dim_date"))
    assert by_range.table("dim_date").count() == 7


def test_visit_gaps_agree_with_the_flagship_query(spark, src):
    wh = fresh(spark)
    loads.backfill_range(wh, src, dt.date(2025, 7, 1), dt.date(2026, 6, 30), dt.date(2026, 7, 1))
    flagship = jobs.visit_gaps_all_dates(spark, data_dir("sf0.001")).drop("invoice_date")
    assert rows(wh.table("fact_visit").select("client_id", "date_id", "days_since_last_purchase")) == rows(flagship)


def test_reloading_late_invoices_equals_a_full_backfill(spark):
    folder = data_dir("sf0.001")
    repaired = jobs.reload_late_days(spark, folder)
    full = fresh(spark)
    loads.backfill_range(full, Sources(spark, folder), jobs.FIRST_DAY, jobs.LAST_DAY, jobs.STREAM_AS_OF)
    invoice = Sources(spark, folder)["invoice"]
    late = invoice.filter(F.col("recorded_at") >= F.lit(jobs.LATE_CUTOFF)).select("client_id").distinct()
    expected = full.table("fact_visit").join(late, "client_id", "left_semi").select(
        "client_id", "date_id", "days_since_last_purchase"
    )
    assert rows(repaired) == rows(expected)


def test_day_without_lines_is_emptied(spark, src):
    wh = fresh(spark)
    day = dt.date(2026, 3, 14)
    loads.fact_daily_sales_load(wh, src, day)
    assert wh.table("fact_daily_sales").count() > 0
    no_lines = src.with_tables(invoice_line=src["invoice_line"].limit(0))
    loads.fact_daily_sales_load(wh, no_lines, day)
    assert wh.table("fact_daily_sales").count() == 0


def test_surrogate_keys_are_kept_and_new_ones_exceed_old(spark):
    out = jobs.assign_surrogate_keys(spark, data_dir("sf0.001"))
    df = out.toPandas()
    assert df["id"].notna().all() and df["id"].is_unique
    assert df["first_load"].any() and (~df["first_load"]).any()
    assert df.loc[~df["first_load"], "id"].min() > df.loc[df["first_load"], "id"].max()


def test_control_totals_agree(spark):
    out = {r.fact_name: r for r in jobs.control_totals(spark, data_dir("sf0.001")).collect()}
    assert out["fact_daily_sales"].units_agree and out["fact_client_product"].units_agree
    assert out["fact_visit"].null_gap_count > 0


def test_natural_keys_hold_after_backfill(spark):
    assert jobs.check_natural_keys(spark, data_dir("sf0.001")).count() == 0


def test_daily_branch_is_stable_and_known(spark, src):
    a, b = fresh(spark), fresh(spark)
    day = dt.date(2026, 3, 14)
    loads.fact_daily_sales_load(a, src, day)
    loads.fact_daily_sales_load(b, src, day)
    picked = [rows(wh.table("fact_daily_sales").select("date_id", "product_id", "branch_id")) for wh in (a, b)]
    assert picked[0] == picked[1]
    branches = {r.id for r in src["branch"].collect()}
    assert {r[2] for r in picked[0]} <= branches


def test_dim_branch_keeps_existing_values(spark, src):
    wh = fresh(spark)
    spark.createDataFrame([(1, "Old", "S", "R", "C"), (99, "Extra", "S", "R", "C")], "id bigint, city string, state string, region string, country string").write.insertInto(wh.name("dim_branch"))
    loads.dim_branch_load(wh, src["branch"])
    got = {r.id: r.city for r in wh.table("dim_branch").collect()}
    assert got[1] == "Old" and got[99] == "Extra" and len(got) == src["branch"].count() + 1


def test_an_upsert_stages_only_the_given_rows(spark, monkeypatch):
    wh = fresh(spark)
    columns, keys = "client_id bigint, product_id bigint, quantity_sold int", ["client_id", "product_id"]
    wh.upsert_table("fact_client_product", spark.createDataFrame([(c, 1, c) for c in range(50)], columns), keys, ["quantity_sold"])
    before = {r.client_id: r for r in wh.table("fact_client_product").collect()}
    staged, stage = [], wh._stage

    @contextlib.contextmanager
    def counted(table, rows):
        with stage(table, rows) as written:
            staged.append(written.count())
            yield written

    monkeypatch.setattr(wh, "_stage", counted)
    wh.upsert_table("fact_client_product", spark.createDataFrame([(7, 1, 70), (90, 1, 9)], columns), keys, ["quantity_sold"])
    after = {r.client_id: r for r in wh.table("fact_client_product").collect()}
    assert staged == [2]
    assert after[7].quantity_sold == 70 and after[7].id == before[7].id
    assert after[90].quantity_sold == 9 and after[90].id > max(r.id for r in before.values())
    assert all(after[c] == r for c, r in before.items() if c != 7) and len(after) == 51


def test_new_ids_are_handed_out_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(tables, "LINES_PER_TASK", 100)
    staged = spark.range(2000).selectExpr("if(id < 10, id + 1, null) id", "id client_id", "id % 7 product_id")
    numbered = fresh(spark).with_ids(staged, ["client_id", "product_id"], 10).cache()
    per_task = [r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
    assert max(per_task) < 300
    assert sorted(r.id for r in numbered.collect()) == list(range(1, 2001))
    assert all(r.id == r.client_id + 1 for r in numbered.filter("client_id < 10").collect())
