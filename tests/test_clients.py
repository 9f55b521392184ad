"""Forgetting and merging clients: nothing names them afterwards, and a stopped run can be started again."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from salesstar.operators import sales
from salesstar.plans import clients, jobs, loads
from salesstar.sources import tables
from salesstar.sources.tables import Sources
from tests.conftest import data_dir

CLIENT_TABLES = {"client": "id", "dim_client": "id", "invoice": "client_id", "fact_visit": "client_id", "fact_client_product": "client_id"}


@pytest.fixture(scope="module")
def filled(spark):
    """A function that fills a new warehouse from a folder of extracts."""

    def fill(folder):
        src = Sources(spark, data_dir(folder))
        wh = jobs.new_warehouse(spark, "clients")
        jobs._store(wh, src, ("client", "invoice", "invoice_line"))
        loads.backfill_range(wh, src, jobs.FIRST_DAY, jobs.LAST_DAY, jobs.BACKFILL_AS_OF)
        return wh

    return fill


def ids_in(wh, table):
    return {r[0] for r in wh.table(table).select(CLIENT_TABLES.get(table, "client_id")).distinct().collect()}


def stop_at(monkeypatch, wh, method, table):
    """Make the next call of a warehouse method on ``table`` fail once, as if the job had been stopped there."""
    real = getattr(type(wh), method)

    def failing(self, name, *args, **kwargs):
        if name == table:
            monkeypatch.undo()
            raise KeyboardInterrupt
        return real(self, name, *args, **kwargs)

    monkeypatch.setattr(type(wh), method, failing)


def test_forgetting_survives_a_stop_and_leaves_no_row_in_any_file(spark, filled, monkeypatch):
    wh = filled("sf0.001")
    loads.archive_old_facts(wh, "2026-01-01")
    everyone = ids_in(wh, "client")
    doomed = [1, *sorted(everyone)[3:9], 987_654_321]
    request = spark.createDataFrame([(i,) for i in doomed], "id bigint")
    owners = {r.id: r.client_id for r in wh.table("invoice").collect()}
    lines = wh.table("invoice_line").count()
    theirs = sum(owners.get(r.invoice_id) in doomed for r in wh.table("invoice_line").collect())
    stop_at(monkeypatch, wh, "delete_where", "fact_visit")
    with pytest.raises(KeyboardInterrupt):
        clients.forget_clients(wh, request)
    clients.forget_clients(wh, spark.createDataFrame([(doomed[2],)], "id bigint"))  # also finishes the stopped one
    assert wh.table("invoice_line").count() == lines - theirs
    for table in [*CLIENT_TABLES, "archive_fact_visit"]:
        column = CLIENT_TABLES.get(table, "client_id")
        assert not ids_in(wh, table) & set(doomed)
        files = glob.glob(f"{wh.location.removeprefix('file:')}/{table}*/**/*.parquet", recursive=True)
        assert files and not spark.read.parquet(*files).filter(F.col(column).isin(doomed)).count()
    assert ids_in(wh, "client") == everyone - set(doomed)
    assert {r.rows_erased for r in clients.forget_clients(wh, request).collect()} == {0}
    assert clients.FORGET not in wh.tables()


def test_days_without_a_matching_row_keep_their_files_and_null_conditions_keep_their_rows(spark, filled):
    wh = filled("sf0.001")
    fact = wh.table("fact_visit")
    day = fact.agg(F.min("date_id")).first()[0]
    before = {r[0] for r in fact.filter(F.col("date_id") != day).select("_metadata.file_path").distinct().collect()}
    gone = fact.filter((F.col("date_id") == day) & (F.col("days_since_last_purchase") > -1)).count()
    left = fact.count() - gone
    nulls = fact.filter(F.col("days_since_last_purchase").isNull()).count()
    condition = (F.col("date_id") == day) & F.col("days_since_last_purchase").isNotNull()
    assert wh.delete_where("fact_visit", condition) == (gone, left)
    assert wh.delete_where("fact_visit", F.col("days_since_last_purchase") < 0) == (0, left)
    after = {r[0] for r in wh.table("fact_visit").filter(F.col("date_id") != day).select("_metadata.file_path").distinct().collect()}
    assert before == after
    assert wh.table("fact_visit").filter(F.col("days_since_last_purchase").isNull()).count() == nulls


@pytest.mark.parametrize("folder, stop", [("odd", None), ("sf0.001", ("replace", "fact_client_product")), ("sf0.001", ("delete_where", "client"))])
def test_merging_clients_moves_their_sales_once(spark, filled, monkeypatch, folder, stop):
    wh = filled(folder)
    groups = {r.client_id: r.group_id for r in jobs.client_identity_groups(spark, data_dir(folder)).collect()}
    removed = {c for c, g in groups.items() if c != g}
    assert removed
    moved = [(r.id, groups.get(r.client_id, r.client_id), r.invoice_date) for r in wh.table("invoice").collect()]
    units = wh.table("fact_client_product").agg(F.sum("quantity_sold")).first()[0]
    if stop:
        stop_at(monkeypatch, wh, *stop)
        with pytest.raises(KeyboardInterrupt):
            clients.merge_duplicate_clients(wh)
    clients.merge_duplicate_clients(wh)
    state = {t: sorted(map(str, wh.table(t).collect())) for t in CLIENT_TABLES}
    assert sorted(map(str, moved)) == sorted(str((r.id, r.client_id, r.invoice_date)) for r in wh.table("invoice").collect())
    invoices = spark.createDataFrame(moved, "id bigint, client_id bigint, invoice_date date")
    columns = ["client_id", "date_id", "days_since_last_purchase"]
    assert sorted(map(str, wh.table("fact_visit").select(*columns).collect())) == sorted(map(str, sales.visit_gaps(invoices).select(*columns).collect()))
    totals = sales.client_product_units(wh.table("invoice_line"), wh.table("invoice")).select("client_id", "product_id", "quantity_sold")
    stored = wh.table("fact_client_product").select(*totals.columns)
    assert sorted(map(str, stored.collect())) == sorted(map(str, totals.collect()))
    assert wh.table("fact_client_product").agg(F.sum("quantity_sold")).first()[0] == units
    assert not any(ids_in(wh, t) & removed for t in CLIENT_TABLES)
    assert clients.merge_duplicate_clients(wh).isEmpty()
    assert state == {t: sorted(map(str, wh.table(t).collect())) for t in CLIENT_TABLES}


def test_storing_and_deleting_leave_the_other_rows_in_their_order(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(2000).selectExpr("id", "'x' name", "cast(null as string) email", "cast(null as string) sex", "cast(null as date) birth_date")
        wh = jobs.new_warehouse(spark, "in_order")
        jobs._store(wh, {"client": rows.coalesce(1).union(rows.filter("id < 3").coalesce(1))}, ("client",))
        stored = [r.id for r in wh.table("client").select("id").collect()]
        assert sorted(stored) == list(range(2000))
        assert [i for i in stored if i > 2] == list(range(3, 2000))
        gone = spark.range(0, 3000, 7).selectExpr("id", "true gone")
        assert wh.delete_where("client", F.col("gone"), gone, "id") == (286, 1714)
        assert [r.id for r in wh.table("client").select("id").collect() if r.id > 2] == [i for i in range(3, 2000) if i % 7]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("most", [0, 100])
def test_rows_with_equal_or_null_keys_are_kept_once(spark, monkeypatch, most):
    monkeypatch.setattr(tables, "BROADCAST_KEYS", most)
    rows = spark.createDataFrame([(1, None), (1, None), (None, None), (None, None), (1, 2), (3, 4)], "a int, b int")
    assert sorted(map(str, tables.without_copies(rows, ("a", "b")).collect())) == sorted(map(str, rows.distinct().collect()))
