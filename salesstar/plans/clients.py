"""Changes to single clients in a warehouse: forgetting them for good, and merging those registered twice.

Both work on the stored tables, in an order that a stopped run can be started
again from: what is still to do is kept in a table of its own until all is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.operators import sales
from salesstar.operators.identity import client_identity_groups
from salesstar.plans.warehouse import Warehouse

FORGET, REDIRECT = "clients_to_forget", "clients_to_redirect"


def _remember(wh: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    """Store ``rows`` as ``table``, unless a stopped run has left one: that is finished first."""
    if table not in wh.tables():
        draft = f"{table}_draft"
        wh.spark.sql(f"DROP TABLE IF EXISTS {wh.name(draft)}")
        rows.write.saveAsTable(wh.name(draft))
        wh.spark.sql(f"ALTER TABLE {wh.name(draft)} RENAME TO {wh.name(table)}")
    return wh.table(table)


def forget_clients(wh: Warehouse, client_ids: DataFrame) -> DataFrame:
    """Erase all rows of the given clients (one column of ids) from sources, dimension, facts and archive.

    Lines go before the invoices that tell whose they are.  Only day
    partitions that hold a row of such a client are rewritten.  Rows without a
    client, and lines whose invoice is missing, stay.  If an earlier run was
    stopped, its clients are erased first, then the given ones.  Returns rows
    erased and left per table.
    """
    erased: dict[str, tuple[int, int]] = {}
    unfinished = FORGET in wh.tables()
    for _ in range(2 if unfinished else 1):
        doomed = _remember(wh, FORGET, client_ids.toDF("client_id").filter("client_id is not null").distinct())
        doomed = doomed.withColumn("doomed", F.lit(True))
        invoices = wh.table("invoice").join(doomed, "client_id").select(F.col("id").alias("invoice_id"), "doomed").distinct()
        as_id = doomed.withColumnRenamed("client_id", "id")
        present = set(wh.tables())
        with wh.stage("doomed_invoices", invoices) as found:
            steps = [("invoice_line", found, "invoice_id"), ("invoice", doomed, "client_id")]
            steps += [(fact, doomed, "client_id") for fact in ("fact_visit", "archive_fact_visit", "fact_client_product")]
            steps += [("dim_client", as_id, "id"), ("client", as_id, "id")]
            for table, lookup, on in steps:
                gone, left = wh.delete_where(table, F.col("doomed"), lookup, on) if table in present else (0, 0)
                erased[table] = (erased.get(table, (0, 0))[0] + gone, left)
        wh.spark.sql(f"DROP TABLE {wh.name(FORGET)}")
    return wh.spark.createDataFrame([(t, *n) for t, n in erased.items()], "table_name string, rows_erased bigint, rows_left bigint")


def merge_duplicate_clients(wh: Warehouse) -> DataFrame:
    """Merge clients registered more than once into the smallest id of their group; returns the kept ids.

    The redirects from old to kept ids are stored first and applied to
    invoices, visits, client-product totals and clients.  Applying one twice
    changes nothing, so a stopped run can be started again.
    """
    groups = client_identity_groups(wh.table("client")).select("client_id", F.col("group_id").alias("kept_id"))
    redirects = _remember(wh, REDIRECT, groups)
    kept = redirects.select(F.col("kept_id").alias("client_id")).distinct().checkpoint()
    if not kept.isEmpty():
        others = redirects.filter("client_id != kept_id")
        invoices = wh.table("invoice").join(others, "client_id", "left")
        wh.replace("invoice", invoices.withColumn("client_id", F.coalesce("kept_id", "client_id")), ["id"])
        _redirect_visits(wh, redirects, kept)
        _redirect_totals(wh, redirects)
        gone = others.select(F.col("client_id").alias("id"), F.lit(True).alias("gone"))
        for table in ("dim_client", "client"):
            wh.delete_where(table, F.col("gone"), gone, "id")
    wh.spark.sql(f"DROP TABLE {wh.name(REDIRECT)}")
    return kept


def _redirect_visits(wh: Warehouse, redirects: DataFrame, kept: DataFrame) -> None:
    """Replace the visits of all group members by those of the kept clients' invoices."""
    gaps = sales.visit_gaps(wh.table("invoice").join(kept, "client_id", "left_semi"))
    fact = wh.table("fact_visit")
    start = wh.last_id("fact_visit")
    with wh.stage("merged_visits", gaps.drop("invoice_date")) as visits:
        members = fact.join(redirects, "client_id", "left_semi")
        days = [r[0] for r in members.select("date_id").union(visits.select("date_id")).distinct().collect()]
        touched = fact.filter(F.col("date_id").isin(days))
        keyed = visits.join(touched.select("client_id", "date_id", "id"), ["client_id", "date_id"], "left")
        rows = wh.with_ids(keyed, ["client_id", "date_id"], start, visits.count())
        others = touched.join(redirects, "client_id", "left_anti")
        wh.replace_partitions("fact_visit", others.unionByName(rows), ["client_id", "date_id"], days)


def _redirect_totals(wh: Warehouse, redirects: DataFrame) -> None:
    """Add the members' totals up under the kept client; a pair the kept client had keeps its id."""
    fact = wh.table("fact_client_product")
    start = wh.last_id("fact_client_product")
    own = fact.join(redirects, "client_id")
    summed = own.groupBy(F.col("kept_id").alias("client_id"), "product_id").agg(
        F.min(F.when(F.col("client_id") == F.col("kept_id"), F.col("id"))).alias("id"),
        F.sum("quantity_sold").cast("int").alias("quantity_sold"),
    )
    with wh.stage("merged_totals", summed) as staged:
        rows = wh.with_ids(staged, ["client_id", "product_id"], start)
        others = fact.join(redirects, "client_id", "left_anti")
        wh.replace("fact_client_product", others.unionByName(rows), ["client_id", "product_id"], check_unique=True)
