"""Jobs without a closed-form SQL answer: checked by brute force, bounds, round trips and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import uuid
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salesstar.functions.expressions import age_band, mean_cents_rounded, normalise_text
from salesstar.operators import mining, sales
from salesstar.operators.approx import sample_invoices_by_month
from salesstar.operators.constraints import source_violations
from salesstar.plans import generate, jobs
from salesstar.plans.warehouse import ValidationError
from salesstar.session import shared_dir
from salesstar.sources import csv as csv_file
from salesstar.sources import tables
from salesstar.sources.tables import Sources
from tests.compare import duckdb_rows
from tests.conftest import data_dir

SMALL = "sf0.001"
MEDIUM = "sf0.01"


def test_age_band_edges(spark):
    df = spark.createDataFrame(
        [(dt.date(2000, 2, 29), dt.date(2018, 2, 28)), (dt.date(2000, 2, 29), dt.date(2018, 3, 1)),
         (dt.date(2030, 1, 1), dt.date(2026, 3, 15)), (None, dt.date(2026, 3, 15)),
         (dt.date(2026, 3, 15), dt.date(2026, 3, 15)), (dt.date(1961, 3, 16), dt.date(2026, 3, 15))],
        "b date, a date",
    )
    got = [r[0] for r in df.select(age_band(F.col("b"), F.col("a"))).collect()]
    assert got == ["13-17", "18-24", "65+", "65+", "0-5", "55-64"]


def test_mean_price_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([(201, 2), (100, 3), (-201, 2), (1005, 10)], "s bigint, n bigint")
    got = [str(r[0]) for r in df.select(mean_cents_rounded(F.col("s"), F.col("n"))).collect()]
    assert got == ["1.01", "0.33", "-1.01", "1.01"]


def test_normalise_text_ignores_case_blanks_and_unicode_form(spark):
    # Made-up names: a decomposed accent, padding and inner blank runs.
    df = spark.createDataFrame([("  Café   Latte ",), ("CAFÉ LATTE",), (None,)], "s string")
    got = [r[0] for r in df.select(normalise_text(F.col("s"))).collect()]
    assert got[0] == got[1] == "café latte" and got[2] is None


def test_client_identity_groups_match_union_find(spark):
    import unicodedata

    folder = data_dir("odd")
    clients = Sources(spark, folder)["client"].collect()

    def norm(s):
        return " ".join(unicodedata.normalize("NFC", s).split()).lower() if s is not None else None

    parent = {c.id: c.id for c in clients}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = defaultdict(list)
    for c in clients:
        if c.email is not None:
            owners[("e", norm(c.email))].append(c.id)
        if c.name is not None and c.birth_date is not None:
            owners[("p", norm(c.name), c.birth_date)].append(c.id)
    for ids in owners.values():
        for other in ids[1:]:
            parent[find(other)] = find(ids[0])
    groups = defaultdict(list)
    for c in clients:
        groups[find(c.id)].append(c.id)
    expected = {(i, min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}
    got = {tuple(r) for r in jobs.client_identity_groups(spark, folder).collect()}
    assert got == expected and expected


def test_frequent_sets_and_rules_match_brute_force(spark):
    folder = data_dir(SMALL)
    support = 0.01
    baskets = defaultdict(set)
    cols, lines = duckdb_rows(
        folder,
        """SELECT DISTINCT l.invoice_id, l.product_id FROM (SELECT DISTINCT * FROM invoice_line) l
           JOIN (SELECT DISTINCT id FROM invoice) i ON i.id = l.invoice_id
           WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL AND l.discount IS NOT NULL""",
    )
    for inv, prod in lines:
        baskets[inv].add(prod)
    n = len(baskets)
    counts = Counter()
    for items in baskets.values():
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(sorted(items), k):
                counts[combo] += 1
    expected = {k: v for k, v in counts.items() if v >= support * n}
    got = {tuple(r["items"]): r["invoices"] for r in jobs.frequent_product_sets(spark, folder, support).collect()}
    assert got == expected
    rules = jobs.product_association_rules(spark, folder, support, 0.2).collect()
    assert {(tuple(r["antecedent"]), r["consequent"]) for r in rules} == {
        (tuple(sorted(set(s) - {c})), c)
        for s, count in expected.items()
        for c in s
        if len(s) > 1 and count >= 0.2 * expected[tuple(sorted(set(s) - {c}))]
    }
    for r in rules:
        s = tuple(sorted(r["antecedent"] + [r["consequent"]]))
        assert r["invoices"] == expected[s]
        assert math.isclose(r["confidence"], expected[s] / expected[tuple(r["antecedent"])])
        assert math.isclose(r["lift"], r["confidence"] / (expected[(r["consequent"],)] / n))


def test_approx_distinct_within_five_percent(spark):
    folder = data_dir(MEDIUM)
    _, exact = duckdb_rows(
        folder,
        "SELECT CAST(strftime(invoice_date, '%Y%m%d') AS BIGINT), COUNT(DISTINCT client_id) FROM invoice WHERE client_id IS NOT NULL GROUP BY 1",
    )
    truth = dict(exact)
    got = {r.date_id: r.clients_estimate for r in jobs.approx_distinct_clients_daily(spark, folder).collect()}
    assert got.keys() == truth.keys()
    assert all(abs(got[k] - truth[k]) <= 0.05 * truth[k] for k in truth)


def test_quantiles_within_rank_error(spark):
    folder = data_dir(MEDIUM)
    _, totals = duckdb_rows(
        folder,
        """SELECT SUM(quantity * unit_price - discount) FROM (SELECT DISTINCT * FROM invoice_line)
           WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND discount IS NOT NULL AND invoice_id IN (SELECT id FROM invoice) GROUP BY invoice_id""",
    )
    values = sorted(float(t[0]) for t in totals)
    n = len(values)
    for r in jobs.approx_invoice_total_quantiles(spark, folder).collect():
        lo = sum(v < r.value for v in values) + 1
        hi = sum(v <= r.value for v in values)
        target = r.quantile * n
        assert r.value in values
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_bounds(spark):
    folder = data_dir(MEDIUM)
    _, shares = duckdb_rows(
        folder,
        """SELECT product_id, COUNT(*) * 1.0 / SUM(COUNT(*)) OVER () FROM (SELECT DISTINCT * FROM invoice_line)
           WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND discount IS NOT NULL GROUP BY product_id""",
    )
    truth = dict(shares)
    got = {r.product_id: r.share_estimate for r in jobs.approx_heavy_hitter_products(spark, folder).collect()}
    assert {p for p, s in truth.items() if s >= 0.01} <= got.keys()
    assert all(truth[p] >= 0.009 and abs(got[p] - truth[p]) <= 0.001 for p in got)


def test_sample_is_repeatable_and_near_fraction(spark):
    folder = data_dir(MEDIUM)
    a = {r.id for r in jobs.sample_invoices_by_month(spark, folder).collect()}
    inv = Sources(spark, folder)["invoice"].repartition(7)
    b = {r.id for r in sample_invoices_by_month(inv.dropDuplicates(["id"]), 0.01, 42).collect()}
    assert a == b
    _, months = duckdb_rows(folder, "SELECT strftime(invoice_date, '%Y-%m'), COUNT(DISTINCT id) FROM invoice GROUP BY 1")
    kept = Counter(r.month for r in jobs.sample_invoices_by_month(spark, folder).collect())
    for month, n in months:
        assert abs(kept[month] - n * 0.01) <= 4 * math.sqrt(n * 0.01) + 2


def test_next_visit_gap_beats_the_median(spark):
    folder = data_dir(MEDIUM)
    pred = {r.client_id: r.predicted_days for r in jobs.next_visit_gap_model(spark, folder).collect()}
    _, truth = duckdb_rows(
        folder,
        """WITH v AS (SELECT DISTINCT client_id, invoice_date FROM invoice WHERE client_id IS NOT NULL)
           SELECT client_id, date_diff('day', MAX(invoice_date) FILTER (WHERE invoice_date < DATE '2026-04-01'),
                                        MIN(invoice_date) FILTER (WHERE invoice_date >= DATE '2026-04-01'))
           FROM v GROUP BY client_id
           HAVING MIN(invoice_date) FILTER (WHERE invoice_date >= DATE '2026-04-01') IS NOT NULL
              AND MAX(invoice_date) FILTER (WHERE invoice_date < DATE '2026-04-01') IS NOT NULL""",
    )
    _, labels = duckdb_rows(
        folder,
        """WITH v AS (SELECT DISTINCT client_id, invoice_date FROM invoice WHERE client_id IS NOT NULL AND invoice_date < DATE '2026-04-01')
           SELECT date_diff('day', invoice_date, LEAD(invoice_date) OVER (PARTITION BY client_id ORDER BY invoice_date)) FROM v""",
    )
    gaps = sorted(g[0] for g in labels if g[0] is not None)
    median = gaps[len(gaps) // 2]
    model = sum(abs(pred[c] - y) for c, y in truth) / len(truth)
    baseline = sum(abs(median - y) for _, y in truth) / len(truth)
    assert all(v > 0 for v in pred.values())
    assert model < baseline


def test_demand_forecast_beats_recent_mean(spark):
    folder = data_dir(MEDIUM)
    fc = {(r.product_id, r.date_id): r.forecast for r in jobs.product_demand_forecast(spark, folder).collect()}
    daily = {(r.product_id, r.date_id): r.quantity_sold for r in jobs.daily_sales_all_dates(spark, folder).collect()}
    products = {p for p, _ in fc}
    june = [int((dt.date(2026, 6, 1) + dt.timedelta(days=i)).strftime("%Y%m%d")) for i in range(30)]
    last28 = [int((dt.date(2026, 5, 4) + dt.timedelta(days=i)).strftime("%Y%m%d")) for i in range(28)]
    base = {p: sum(daily.get((p, d), 0) for d in last28) / 28 for p in products}
    model_err = sum(abs(fc[(p, d)] - daily.get((p, d), 0)) for p in products for d in june)
    base_err = sum(abs(base[p] - daily.get((p, d), 0)) for p in products for d in june)
    assert len(fc) == len(products) * 30 and all(v >= 0 for v in fc.values())
    assert model_err <= base_err


def test_return_model_auc(spark):
    folder = data_dir(MEDIUM)
    scores = {r.client_id: r.return_probability for r in jobs.client_return_model(spark, folder).collect()}
    _, back = duckdb_rows(
        folder,
        "SELECT DISTINCT client_id FROM invoice WHERE invoice_date BETWEEN DATE '2026-04-01' AND DATE '2026-06-30' AND client_id IS NOT NULL",
    )
    returned = {c for (c,) in back}
    pos = [s for c, s in scores.items() if c in returned]
    neg = [s for c, s in scores.items() if c not in returned]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert all(0 <= s <= 1 for s in scores.values())
    assert wins / (len(pos) * len(neg)) >= 0.65


def test_generated_sources_are_repeatable_and_valid(spark):
    names = Sources(spark, data_dir(SMALL))["name_pool"]
    a = generate.generate_sources(spark, names, 40, 30, 60, 250)
    b = generate.generate_sources(spark, names.repartition(5), 40, 30, 60, 250)
    for t in a:
        assert sorted(a[t].collect()) == sorted(b[t].repartition(3).collect()), t
    assert source_violations(a).count() == 0
    assert {t: a[t].count() for t in ("product", "client", "invoice", "invoice_line", "combo", "combo_product")} == {
        "product": 40, "client": 30, "invoice": 60, "invoice_line": 250, "combo": 3, "combo_product": 40,
    }
    c = a["client"].toPandas()
    assert c["sex"].isin(["M", "F"]).all()
    assert (c["email"] == c["name"].str.lower().str.replace(" ", "") + c["id"].astype(str) + "@example.com").all()


def test_csv_round_trip_and_malformed_file(spark):
    folder = data_dir(SMALL)
    back = jobs.csv_export_visits(spark, folder)
    gaps = jobs.visit_gaps_all_dates(spark, folder)
    assert back.count() == gaps.count() and back.filter(F.col("days_since_last_purchase").isNull()).count() > 0
    bad = f"{shared_dir(spark)}/bad-csv-{uuid.uuid4().hex[:8]}"
    # Made-up malformed export: a non-numeric gap and a short row.
    spark.createDataFrame([("id,client_id,date_id,days_since_last_purchase",), ("1,2,20260101,x",), ("3,4",)], "v string").coalesce(1).write.text(bad)
    with pytest.raises(Exception):
        csv_file.csv_import(spark, bad).collect()


def test_sales_lines_are_dealt_to_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(tables, "LINES_PER_TASK", 100)
    lines = spark.range(2000).selectExpr(
        "id", "id div 4 invoice_id", "id % 7 product_id", "1 quantity", "cast(2 as decimal(9,2)) unit_price", "cast(0 as decimal(4,2)) discount"
    )
    invoices = spark.range(500).selectExpr("id", "date'2026-01-01' invoice_date", "id % 9 client_id")
    sold = tables.sales_lines(lines.union(lines.filter("id < 50")), invoices)
    per_task = [r["count"] for r in sold.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 2000
    assert max(per_task) < 300


def test_pairs_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(tables, "LINES_PER_TASK", 100)
    dealt = []
    repartition = type(spark.range(1)).repartition
    monkeypatch.setattr(type(spark.range(1)), "repartition", lambda df, n, *on: dealt.append((n, *on)) or repartition(df, n, *on))
    sold = spark.range(1200).selectExpr("id div 3 invoice_id", "id % 3 product_id")
    got = {(r.product_a, r.product_b): r.invoices for r in mining.product_pair_counts(sold).collect()}
    assert got == {(0, 1): 400, (0, 2): 400, (1, 2): 400}
    assert dealt == [(12, "invoice_id")]


def test_visit_gaps_are_taken_in_tasks_of_bounded_size(spark):
    invoices = spark.range(2000).selectExpr("id % 100 client_id", "date_add(date'2026-01-01', cast(id div 200 as int)) invoice_date")
    gaps = sales.visit_gaps(invoices, 20)
    per_task = [r["count"] for r in gaps.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 1000
    assert max(per_task) < 300
    assert sorted(gaps.collect()) == sorted(sales.visit_gaps(invoices).collect())


def test_repeated_keys_are_found_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(tables, "LINES_PER_TASK", 100)
    dealt = []
    repartition = type(spark.range(1)).repartition
    monkeypatch.setattr(type(spark.range(1)), "repartition", lambda df, n, *on: dealt.append(n) or repartition(df, n, *on))
    wh = jobs.new_warehouse(spark, "checked")
    rows = spark.range(1000).selectExpr("id", "id div 10 client_id", "id % 10 date_id")
    wh._check("fact_visit", rows, ["client_id", "date_id"], True)
    assert dealt == [20]
    with pytest.raises(ValidationError, match="keys repeat"):
        wh._check("fact_visit", rows.withColumn("date_id", F.greatest("date_id", F.lit(1))), ["client_id", "date_id"], True)
    with pytest.raises(ValidationError, match="ids repeat"):
        wh._check("fact_visit", rows.withColumn("id", F.greatest("id", F.lit(1))), ["client_id", "date_id"], True)
    with pytest.raises(ValidationError, match="null in 5 new rows"):
        wh._check("fact_visit", rows.withColumn("client_id", F.expr("if(id < 5, null, client_id)")), ["client_id", "date_id"], True)


def test_a_days_visitors_are_sent_to_the_invoices(spark, monkeypatch):
    sent, broadcast = [], F.broadcast
    monkeypatch.setattr(tables.F, "broadcast", lambda df: sent.append(df) or broadcast(df))
    invoices = spark.range(400).selectExpr("id % 40 client_id", "date_add(date'2026-01-01', cast(id % 7 as int)) invoice_date")
    visits = sales.visit_gaps_for_day(invoices.filter("client_id < 20 or invoice_date < '2026-01-05'"), "2026-01-07")
    assert [sorted(r[0] for r in df.collect()) for df in sent] == [list(range(20))]
    assert {(r.client_id, r.days_since_last_purchase) for r in visits.collect()} == {(c, 1) for c in range(20)}
