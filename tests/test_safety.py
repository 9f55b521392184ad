"""Interrupted writes, refused rows, archives, folder feeds and long chains lose nothing."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from salesstar.operators import constraints, sales
from salesstar.operators.components import connected_components
from salesstar.plans import jobs, loads
from salesstar.plans.warehouse import ValidationError
from salesstar.session import run_dir
from salesstar.sources.csv import csv_import
from salesstar.sources.tables import Sources
from salesstar.streaming import feeds
from tests.compare import normalise
from tests.conftest import data_dir

SMALL = "sf0.001"


def test_a_write_that_breaks_halfway_leaves_the_table_as_it_was(spark):
    wh = jobs.new_warehouse(spark)
    wh.append("dim_product", spark.createDataFrame([(1, "only here"), (2, "old")], "id bigint, name string"))
    broken = spark.range(2, 5).select("id", F.when(F.col("id") == 4, F.raise_error(F.lit("stop"))).otherwise("new").alias("name"))
    with pytest.raises(PySparkException):
        wh.replace("dim_product", broken, ["id"])
    assert {tuple(r) for r in wh.table("dim_product").collect()} == {(1, "only here"), (2, "old")}
    loads.dim_product_load(wh, broken.filter("id < 4"))
    assert {tuple(r) for r in wh.table("dim_product").collect()} == {(1, "only here"), (2, "new"), (3, "new")}


def test_a_switch_that_stops_between_its_renames_is_completed(spark):
    wh = jobs.new_warehouse(spark)
    wh.append("dim_product", spark.createDataFrame([(1, "a")], "id bigint, name string"))
    spark.sql(f"ALTER TABLE {wh.name('dim_product')} RENAME TO {wh.name('dim_product__replaced')}")
    wh.create()
    assert [tuple(r) for r in wh.table("dim_product").collect()] == [(1, "a")]


def test_a_repeated_key_stops_a_dimension_load(spark):
    wh = jobs.new_warehouse(spark)
    with pytest.raises(ValidationError):
        loads.dim_product_load(wh, spark.createDataFrame([(1, "a"), (1, "b")], "id bigint, name string"))
    assert wh.table("dim_product").count() == 0


@pytest.mark.parametrize("folder", [SMALL, "odd"])
def test_stored_sources_break_no_rule(spark, folder):
    wh = jobs.new_warehouse(spark)
    tables = {t: Sources(spark, data_dir(folder))[t] for t in constraints.PARENTS_FIRST}
    for r in loads.load_source_tables(wh, tables).collect():
        assert r.rows_read == r.copies + r.own_faults + r.parent_faults + r.rows_stored
        assert wh.table(r.table_name).count() == r.rows_stored
    stored = {t: wh.table(t) for t in tables}
    assert constraints.source_violations(stored).count() == 0


def test_archived_facts_are_neither_lost_nor_doubled(spark):
    wh = jobs.new_warehouse(spark)
    loads.backfill_range(wh, Sources(spark, data_dir(SMALL)), dt.date(2025, 12, 20), dt.date(2026, 1, 10), dt.date(2026, 2, 1))
    before = normalise(wh.table("fact_visit").collect())
    first = normalise(loads.archive_old_facts(wh, dt.date(2026, 1, 1)).collect())
    assert normalise(loads.archive_old_facts(wh, dt.date(2026, 1, 1)).collect()) == first
    archived, live = wh.table("archive_fact_visit"), wh.table("fact_visit")
    assert archived.filter("date_id >= 20260101").isEmpty() and live.filter("date_id < 20260101").isEmpty()
    assert normalise(archived.unionByName(live).collect()) == before


def test_streams_read_tables_stored_as_folders_in_any_order(spark):
    folder, source = run_dir(spark, "feed"), Sources(spark, data_dir(SMALL))
    lines = source["invoice_line"]
    late = F.col("recorded_at") > F.lit(dt.datetime(2026, 1, 1))
    for part in (lines.filter(late), lines.filter(~late)):  # newest first
        part.coalesce(1).write.mode("append").parquet(f"{folder}/invoice_line.parquet")
    wh = jobs.new_warehouse(spark)
    feed = feeds.read_feed(spark, f"{folder}/invoice_line.parquet", "invoice_line", max_files_per_trigger=1)
    got = feeds.stream_arrivals_by_hour(feed, source["invoice"], wh, f"{wh.location}/_cp")
    assert normalise(got.collect()) == normalise(jobs.stream_arrivals_by_hour(spark, data_dir(SMALL)).collect())
    assert got.agg(F.sum("lines")).first()[0] == lines.select("id").distinct().count()


def test_a_long_chain_is_one_component(spark):
    links = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links)
    assert found.count() == 1001 and found.filter("component != 0").isEmpty()


def test_a_malformed_csv_fails_even_when_only_counted(spark):
    path = run_dir(spark, "csv")
    spark.createDataFrame([("id,client_id,date_id,days_since_last_purchase",), ("1,2,x,4",)], "value string").coalesce(1).write.text(path)
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED_RECORD"):
        csv_import(spark, path).count()


def test_wide_daily_totals_pass_reports_and_stop_the_narrow_fact(spark):
    day = dt.date(2026, 1, 1)
    lines = spark.createDataFrame(
        [(i, decimal.Decimal("9999999.99"), decimal.Decimal("0.00"), 1, 1, 1, dt.datetime(2026, 1, 1)) for i in (1, 2)],
        Sources(spark, data_dir(SMALL))["invoice_line"].schema,
    )
    invoices = spark.createDataFrame([(1, day, decimal.Decimal("0.00"), 1, dt.datetime(2026, 1, 1))], Sources(spark, data_dir(SMALL))["invoice"].schema)
    daily = sales.daily_product_sales(lines, invoices, spark.createDataFrame([(1,)], "id bigint"))
    assert daily.first().net_amount == decimal.Decimal("19999999.98")
    with pytest.raises(PySparkException):
        sales.invoice_totals(invoices, lines).collect()
