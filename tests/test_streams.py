"""Streams equal their batch results, also across a stop and restart on the same checkpoint."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesstar.plans import jobs, loads
from salesstar.plans.warehouse import Warehouse
from salesstar.session import shared_dir
from salesstar.sources.tables import Sources
from salesstar.streaming import feeds
from salesstar.streaming.visit_state import changed_gaps
from tests.compare import duckdb_rows, normalise
from tests.conftest import data_dir


def fresh(spark) -> Warehouse:
    tag = uuid.uuid4().hex[:10]
    wh = Warehouse(spark, f"stream_{tag}", location=f"{shared_dir(spark)}/stream-{tag}")
    wh.create()
    return wh


def split_feed(spark, table: str, parts: int) -> tuple[str, list]:
    """Write ``table`` as files by arrival order into a new feed folder; returns the folder and the pieces."""
    src = Sources(spark, data_dir("sf0.001"))[table]
    ordered = src.withColumn("_part", F.ntile(parts).over(Window.orderBy("recorded_at", "id")))
    pieces = [ordered.filter(F.col("_part") == i + 1).drop("_part") for i in range(parts)]
    return f"{shared_dir(spark)}/feed-{uuid.uuid4().hex[:10]}", pieces


def feed(spark, folder: str, pieces, upto: int):
    for i in range(upto):
        pieces[i].coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("restart", [False, True])
def test_stream_visit_gaps_equals_batch(spark, restart):
    folder, pieces = split_feed(spark, "invoice", 4)
    wh = fresh(spark)
    checkpoint = f"{wh.location}/_cp"
    if restart:
        feed(spark, folder, pieces, 2)
        feeds.stream_visit_gaps(feeds.read_feed(spark, folder, "invoice", max_files_per_trigger=1), wh, checkpoint)
        pieces = pieces[2:]
    feed(spark, folder, pieces, len(pieces))
    out = feeds.stream_visit_gaps(feeds.read_feed(spark, folder, "invoice", max_files_per_trigger=1), wh, checkpoint)
    expected = jobs.visit_gaps_all_dates(spark, data_dir("sf0.001")).drop("invoice_date")
    assert normalise(out.collect()) == normalise(expected.collect())


def test_changed_gaps_lead_to_the_gaps_of_all_dates():
    draw = random.Random(5)
    days = [dt.date(2025, 12, 20) + dt.timedelta(days=i) for i in range(30)]
    for _ in range(200):
        known, gaps, seen = [], {}, set()
        for _ in range(4):
            arrived = set(draw.sample(days, draw.randrange(5)))
            known, changes = changed_gaps(known, {int(f"{d:%Y%m%d}") for d in arrived})
            assert all(gaps.get(date, -1) != gap for date, gap in changes)  # nothing is written that stays the same
            gaps.update(changes)
            seen |= arrived
        ordered = sorted(seen)
        expected = {int(f"{d:%Y%m%d}"): (d - ordered[i - 1]).days if i else None for i, d in enumerate(ordered)}
        assert gaps == expected and known == sorted(expected)


def test_a_new_visit_stream_continues_from_stored_visits(spark):
    wh = fresh(spark)
    stored = "client_id bigint, date_id bigint, days_since_last_purchase int"
    loads.fact_visit_upsert(wh, spark.createDataFrame([(1, 20260105, None), (1, 20260110, 5), (2, 20260110, None)], stored))
    ids = {(r.client_id, r.date_id): r.id for r in wh.table("fact_visit").collect()}
    arrived = [(1, 1, "2026-01-07"), (1, 1, "2026-01-07"), (2, None, "2026-01-08"), (3, 3, "2026-01-10"), (4, 1, "2026-01-05")]
    rows = spark.createDataFrame(arrived, "id bigint, client_id bigint, day string")
    rows = rows.select("id", "client_id", F.to_date("day").alias("invoice_date"))
    folder = f"{wh.location}/_feed"
    rows.coalesce(1).write.parquet(folder)
    out = feeds.stream_visit_gaps(feeds.read_feed(spark, folder, "invoice"), wh, f"{wh.location}/_cp")
    expected = [(1, 20260105, None), (1, 20260107, 2), (1, 20260110, 3), (2, 20260110, None), (3, 20260110, None)]
    assert sorted(map(tuple, out.collect()), key=lambda r: r[:2]) == expected
    after = {(r.client_id, r.date_id): r.id for r in wh.table("fact_visit").collect()}
    assert ids.items() <= after.items() and len(set(after.values())) == len(after)


def test_stream_line_dedup_keeps_one_copy_per_id_across_restart(spark):
    folder, pieces = split_feed(spark, "invoice_line", 3)
    wh = fresh(spark)
    checkpoint = f"{wh.location}/_cp"
    feed(spark, folder, pieces, 1)
    feeds.stream_line_dedup(feeds.read_feed(spark, folder, "invoice_line"), wh, checkpoint)
    # Deliver the first file again, as a re-sent extract, plus the rest.
    pieces[0].coalesce(1).write.mode("append").parquet(folder)
    feed(spark, folder, pieces[1:], 2)
    out = feeds.stream_line_dedup(feeds.read_feed(spark, folder, "invoice_line", max_files_per_trigger=1), wh, checkpoint)
    path = data_dir("sf0.001")
    cols, expected = duckdb_rows(path, "SELECT DISTINCT * FROM invoice_line")
    assert normalise(out.select(*cols).collect()) == normalise(expected)


def test_stream_client_product_totals_equals_batch(spark):
    folder, pieces = split_feed(spark, "invoice_line", 3)
    feed(spark, folder, pieces, 3)
    wh = fresh(spark)
    src = Sources(spark, data_dir("sf0.001"))
    out = feeds.stream_client_product_totals(
        feeds.read_feed(spark, folder, "invoice_line", max_files_per_trigger=1), src["invoice"], wh, f"{wh.location}/_cp"
    )
    expected = jobs.fact_client_product_load(spark, data_dir("sf0.001")).select(
        "client_id", "product_id", F.col("quantity_sold").cast("bigint")
    )
    assert normalise(out.collect()) == normalise(expected.collect())


def test_stream_daily_refresh_equals_backfill(spark):
    folder, pieces = split_feed(spark, "invoice", 3)
    feed(spark, folder, pieces, 3)
    wh = fresh(spark)
    src = Sources(spark, data_dir("sf0.001"))
    feeds.stream_daily_refresh(
        feeds.read_feed(spark, folder, "invoice", max_files_per_trigger=1), src, wh, f"{wh.location}/_cp", jobs.STREAM_AS_OF
    )
    dates = src.invoices().agg(F.min("invoice_date"), F.max("invoice_date")).first()
    full = fresh(spark)
    loads.backfill_range(full, src, dates[0], dates[1], jobs.STREAM_AS_OF)
    for table in ("fact_visit", "fact_daily_sales", "fact_client_product", "dim_client", "dim_product"):
        assert normalise(wh.table(table).drop("id").collect()) == normalise(full.table(table).drop("id").collect()), table
    invoiced = {r[0] for r in src.invoices().select(F.date_format("invoice_date", "yyyyMMdd").cast("bigint")).distinct().collect()}
    assert {r.id for r in wh.table("dim_date").collect()} == invoiced


def test_stream_arrivals_by_hour_counts_each_line_once(spark):
    out = jobs.stream_arrivals_by_hour(spark, data_dir("sf0.001"))
    path = data_dir("sf0.001")
    sql = """WITH l AS (SELECT DISTINCT * FROM invoice_line), i AS (SELECT DISTINCT id, invoice_date FROM invoice)
    SELECT date_trunc('hour', l.recorded_at) AS window_start, CAST(COUNT(*) AS BIGINT) AS lines,
           CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
           CAST(SUM(CASE WHEN i.invoice_date IS NOT NULL AND CAST(l.recorded_at AS DATE) > i.invoice_date THEN 1 ELSE 0 END) AS BIGINT) AS late_lines
    FROM l LEFT JOIN i ON i.id = l.invoice_id GROUP BY 1"""
    cols, expected = duckdb_rows(path, sql)
    assert normalise(out.select(*cols).collect()) == normalise(expected)


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_no_batch_wipes_out_another_whatever_the_session_overwrites(spark, mode):
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, mode)
    try:
        path = data_dir("sf0.001")
        folder, pieces = split_feed(spark, "invoice_line", 3)
        wh, invoices = fresh(spark), Sources(spark, path)["invoice"]
        for arrived in (pieces[:2], pieces[2:]):  # two batches, then a restart with a third
            feed(spark, folder, arrived, len(arrived))
            read = feeds.read_feed(spark, folder, "invoice_line", max_files_per_trigger=1)
            lines = feeds.stream_line_dedup(read, wh, f"{wh.location}/_lines")
            totals = feeds.stream_client_product_totals(read, invoices, wh, f"{wh.location}/_totals")
            hours = feeds.stream_arrivals_by_hour(read, invoices, wh, f"{wh.location}/_hours")
        n = Sources(spark, path).lines().count()
        assert lines.count() == hours.agg(F.sum("lines")).first()[0] == n
        units = jobs.fact_client_product_load(spark, path).agg(F.sum("quantity_sold")).first()[0]
        assert totals.agg(F.sum("quantity_sold")).first()[0] == units
    finally:
        spark.conf.set(key, before)
