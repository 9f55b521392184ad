"""Archived facts: they outlive their warehouse, come back without loss, and never stand beside a live copy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesstar.plans import jobs, loads
from salesstar.sources.tables import Sources
from tests.conftest import data_dir
from tests.test_clients import stop_at


@pytest.fixture()
def archived(spark):
    src = Sources(spark, data_dir("sf0.001"))
    wh = jobs.new_warehouse(spark, "archived")
    loads.backfill_range(wh, src, jobs.FIRST_DAY, jobs.LAST_DAY, jobs.BACKFILL_AS_OF)
    before = {fact: {tuple(r) for r in wh.table(fact).collect()} for fact in loads.DAY_FACTS}
    loads.archive_old_facts(wh, "2026-01-01")
    return src, wh, before


def test_restoring_survives_a_stop_and_late_invoices_bring_their_day_back(spark, archived, monkeypatch):
    src, wh, before = archived
    late = src["invoice"].filter("invoice_date = date '2025-12-24'")
    loads.reload_day_facts(wh, src, late)
    for fact in loads.DAY_FACTS:
        assert wh.table(fact).filter("date_id = 20251224").count() > 0 == wh.table(f"archive_{fact}").filter("date_id = 20251224").count()
    stop_at(monkeypatch, wh, "delete_days", "archive_fact_daily_sales")
    with pytest.raises(KeyboardInterrupt):
        loads.restore_archived_days(wh)
    loads.restore_archived_days(wh)
    for fact in loads.DAY_FACTS:
        assert {tuple(r) for r in wh.table(fact).collect()} == before[fact]
        assert wh.table(fact).count() == len(before[fact]) and wh.table(f"archive_{fact}").isEmpty()


def test_archives_outlive_the_warehouse_and_new_branches_move_no_stored_row(spark, archived):
    src, wh, before = archived
    more = src["branch"].unionByName(src["branch"].limit(1).withColumn("id", F.lit(6).cast("bigint")))
    loads.fact_daily_sales_load(wh, src.with_tables(branch=more), "2026-03-14")
    day = {tuple(r) for r in wh.table("fact_daily_sales").filter("date_id = 20260314").collect()}
    columns = wh.columns("fact_daily_sales")
    assert day == {r for r in before["fact_daily_sales"] if r[columns.index("date_id")] == 20260314}
    wh.drop()
    assert sorted(wh.tables()) == ["archive_fact_daily_sales", "archive_fact_visit"]
    empty = jobs.new_warehouse(spark, "empty")
    empty.drop()
    assert not spark.catalog.databaseExists(empty.database)


def test_a_new_warehouse_is_empty_and_fits_the_extracts(spark):
    rows = jobs.create_warehouse(spark, data_dir("sf0.001")).collect()
    assert len({r.table_name for r in rows}) == 13
    assert not any(r.row_count for r in rows) and all(r.in_extract is not False for r in rows)


def test_recommendations_are_new_to_the_client_and_hit_as_often_as_the_most_bought(spark):
    folder = data_dir("sf0.01")
    src = Sources(spark, folder)
    sold = src.sales_lines().filter("client_id is not null").join(src["product"].select(F.col("id").alias("product_id")), "product_id", "left_semi")
    pairs = sold.select("client_id", "product_id", (F.col("invoice_date") < "2026-06-01").alias("old")).distinct().collect()
    own, later, buyers = {}, set(), {}
    for client, product, old in pairs:
        if old:
            own.setdefault(client, set()).add(product)
            buyers[product] = buyers.get(product, 0) + 1
        else:
            later.add((client, product))
    got = {}
    for r in jobs.recommend_products(spark, folder).orderBy("client_id", "rank").collect():
        got.setdefault(r.client_id, []).append(r.product_id)
        assert r.rank == len(got[r.client_id])
    catalog = {r.id for r in src["product"].collect()}
    popular = sorted(catalog, key=lambda p: (-buyers.get(p, 0), p))
    plain = {c: [p for p in popular if p not in had][:10] for c, had in own.items()}
    assert {c: len(set(p)) for c, p in got.items()} == {c: len(p) for c, p in plain.items() if p}
    assert all(p in catalog and p not in own[c] for c, ps in got.items() for p in ps)
    hits = [sum((c, p) in later for c, ps in lists.items() for p in ps) for lists in (got, plain)]
    assert hits[0] >= 0.95 * hits[1] > 0
