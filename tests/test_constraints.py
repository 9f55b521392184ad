"""Each source rule catches a fault injected into otherwise valid rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from salesstar.operators import constraints
from salesstar.plans import generate
from salesstar.sources.tables import Sources
from tests.conftest import data_dir


def clean_tables(spark):
    names = Sources(spark, data_dir("sf0.001"))["name_pool"]
    return generate.generate_sources(spark, names, 12, 10, 20, 60)


def test_generated_sources_have_no_violations(spark):
    tables = clean_tables(spark)
    assert constraints.source_violations(tables).count() == 0
    assert constraints.check_not_null(tables).count() == 0


def test_each_rule_reports_its_fault(spark):
    tables = clean_tables(spark)
    ts = dt.datetime(2026, 6, 1, 10, 0)
    # Made-up faulty rows: a null name, an over-long email, an orphan client,
    # a line of a missing invoice and a repeated invoice id.
    extra_client = spark.createDataFrame(
        [(100, "x" * 70 + "@example.com", None, "M", dt.date(1990, 1, 1))],
        "id bigint, email string, name string, sex string, birth_date date",
    )
    extra_invoice = spark.createDataFrame(
        [(1000, dt.date(2026, 6, 1), 0, 555, ts)], "id bigint, invoice_date date, total_amount int, client_id bigint, recorded_at timestamp"
    ).select("id", "invoice_date", F.col("total_amount").cast("decimal(9,2)"), "client_id", "recorded_at")
    repeated = tables["invoice"].filter(F.col("id") == 1)
    extra_line = spark.createDataFrame(
        [(5000, None, None, 1, 1, 9999, ts)],
        "id bigint, unit_price decimal(9,2), discount decimal(4,2), quantity int, product_id bigint, invoice_id bigint, recorded_at timestamp",
    )
    faulty = dict(tables)
    faulty["client"] = tables["client"].unionByName(extra_client)
    faulty["invoice"] = tables["invoice"].unionByName(extra_invoice).unionByName(repeated)
    faulty["invoice_line"] = tables["invoice_line"].unionByName(extra_line)
    got = {tuple(r) for r in constraints.source_violations(faulty).collect()}
    assert got == {
        ("client", "100", "null", "name"),
        ("client", "100", "too_long", "email"),
        ("invoice", "1000", "orphan", "client_id"),
        ("invoice", "1", "repeated", "id"),
        ("invoice_line", "5000", "orphan", "invoice_id"),
        ("invoice_line", "5000", "null", "unit_price"),
        ("invoice_line", "5000", "null", "discount"),
    }
    nulls = {(r.table_name, r.column_name): r.null_count for r in constraints.check_not_null(faulty).collect()}
    assert nulls == {("client", "name"): 1, ("invoice_line", "unit_price"): 1, ("invoice_line", "discount"): 1}
    keys = {(r.table_name, r.key_value): r.row_count for r in constraints.check_primary_keys(faulty).collect()}
    assert keys == {("invoice", "1"): 2}
    judged = constraints.judged_rows(faulty, lambda table, rows: rows)
    bad = {t: {r[0]: (set(r.own_faults), r.parent_fault) for r in d.collect() if r.own_faults or r.parent_fault} for t, d in judged.items()}
    assert bad["client"] == {100: ({"null name", "too_long email"}, False)}
    assert bad["invoice"].keys() == {1000}
    assert bad["invoice_line"] == {5000: ({"orphan invoice_id", "null unit_price", "null discount"}, False)}
    assert judged["invoice"].filter("id = 1").count() == 1
