"""Structured Streaming jobs over the invoice and invoice-line arrival feeds.

A feed is a folder of Parquet files that grows as extracts arrive; files are
read with the declared schema, oldest first.  Each job keeps its progress in
a checkpoint folder, so a stopped query restarted on the same checkpoint
resumes where it stopped.  Sinks are written from ``foreachBatch`` in ways a
replayed micro-batch cannot double:

* rows tagged with the batch id overwrite that batch's partition;
* derived facts are *recomputed* for the keys a batch touches, never
  incremented.

Duplicate ids are dropped with streaming ``dropDuplicates``, whose state
lives in the checkpoint; no watermark bounds it where copies may arrive
arbitrarily late, so use the RocksDB state store for large feeds.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstar.functions.expressions import date_id
from salesstar.operators import sales
from salesstar.plans import loads
from salesstar.plans.warehouse import Warehouse
from salesstar.sources.schemas import SOURCE_SCHEMAS
from salesstar.sources.tables import Sources, dedup
from salesstar.streaming.visit_state import visit_changes


def read_feed(
    spark: SparkSession,
    path: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over a Parquet file or folder of files with ``table``'s schema.

    A path without files is an error, not an empty stream.
    """
    if not spark.read.schema(SOURCE_SCHEMAS[table]).parquet(path).inputFiles():
        raise FileNotFoundError(f"no Parquet files for {table} in {path}")
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern that only matches itself, the path may be one file as well as a folder.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def run_available(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    name: str | None = None,
) -> None:
    """Process everything available in the feed now, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .queryName(name or f"feed_{uuid.uuid4().hex[:8]}")
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _batch_table(wh: Warehouse, table: str, schema_ddl: str) -> str:
    name = wh.name(table)
    wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}, batch_id bigint) USING parquet PARTITIONED BY (batch_id)")
    return name


def _overwrite_batch(wh: Warehouse, table: str, rows: DataFrame, batch_id: int) -> None:
    target = wh.table(table)
    cols = [c for c in target.columns if c != "batch_id"]
    out = rows.select(*cols).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    with wh._dynamic_overwrite(rows.sparkSession):
        out.write.insertInto(wh.name(table), overwrite=True)
    wh.refresh(table)


# ------------------------------------------------------------ line dedup
LINE_DDL = (
    "id bigint, unit_price decimal(9,2), discount decimal(4,2), quantity int, "
    "product_id bigint, invoice_id bigint, recorded_at timestamp"
)


def stream_line_dedup(lines: DataFrame, wh: Warehouse, checkpoint: str, table: str = "line_feed") -> DataFrame:
    """Keep exactly one copy of each line id from a line feed; returns the deduplicated table."""
    _batch_table(wh, table, LINE_DDL)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _overwrite_batch(wh, table, batch, batch_id)

    run_available(lines.dropDuplicates(["id"]), checkpoint, handle)
    return wh.table(table).drop("batch_id")


# --------------------------------------------------- client-product totals
def stream_client_product_totals(
    lines: DataFrame, invoices: DataFrame, wh: Warehouse, checkpoint: str
) -> DataFrame:
    """Maintain all-history units per (client, product) in fact_client_product from a line feed.

    ``invoices`` is the complete invoice table.  Each batch's new lines are
    reduced to per-pair units and stored under the batch id, so a replayed
    batch changes nothing.  The totals are added up from all stored batches
    once, after the last one; a run that stopped before is made good by the next.
    """
    _batch_table(wh, "client_product_batches", "client_id bigint, product_id bigint, quantity_sold bigint")
    inv = dedup(invoices)

    def handle(batch: DataFrame, batch_id: int) -> None:
        units = sales.client_product_units(batch, inv).select(
            "client_id", "product_id", F.col("quantity_sold").cast("bigint").alias("quantity_sold")
        )
        _overwrite_batch(wh, "client_product_batches", units, batch_id)

    run_available(lines.dropDuplicates(["id"]), checkpoint, handle)
    stored = wh.table("client_product_batches").groupBy("client_id", "product_id")
    totals = stored.agg(F.sum("quantity_sold").cast("int").alias("quantity_sold"))
    wh.upsert_table("fact_client_product", totals, ["client_id", "product_id"], ["quantity_sold"])
    return wh.table("fact_client_product").select(
        "client_id", "product_id", F.col("quantity_sold").cast("bigint").alias("quantity_sold")
    )


# ------------------------------------------------------------- visit gaps
def stream_visit_gaps(invoices: DataFrame, wh: Warehouse, checkpoint: str) -> DataFrame:
    """Maintain fact_visit from an invoice feed, fixing later visits when an earlier one arrives late.

    Each client's purchase dates are state in the checkpoint.  A batch yields
    only the visits that are new or whose gap changed, and only their days are
    rewritten; a replayed batch writes the same rows.  A new checkpoint starts
    from the visits already stored.  Start a new one after another job has
    added, merged or erased visits, as the state does not follow such changes.
    """
    arrived = invoices.filter("client_id is not null and invoice_date is not null")
    arrived = arrived.select("client_id", date_id(F.col("invoice_date")).alias("date_id"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        loads.fact_visit_upsert(wh, batch)

    with _keyed_state(wh.spark):
        run_available(visit_changes(arrived, wh.table("fact_visit")), checkpoint, handle)
    return wh.table("fact_visit").select("client_id", "date_id", "days_since_last_purchase")


@contextlib.contextmanager
def _keyed_state(spark: SparkSession):
    """Start streams with the state store that keyed state needs."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(key, before)


# ------------------------------------------------------- arrivals per hour
def stream_arrivals_by_hour(lines: DataFrame, invoices: DataFrame, wh: Warehouse, checkpoint: str) -> DataFrame:
    """Lines, units and late lines per hour of arrival.

    Each line id counts once, however late its copies come.  A batch stores
    its own counts per hour under its id, so a replayed batch changes nothing,
    and files may arrive in any order; an hour's counts are the sums over
    all batches.  A line is late when it arrives on a calendar day after its
    invoice's date; lines of unknown invoices are not late.
    """
    _batch_table(wh, "arrivals_by_hour", "window_start timestamp, lines bigint, units bigint, late_lines bigint")
    inv = dedup(invoices).select(F.col("id").alias("invoice_id"), "invoice_date")

    def handle(batch: DataFrame, batch_id: int) -> None:
        late = F.coalesce(F.to_date("recorded_at") > F.col("invoice_date"), F.lit(False))
        hourly = (
            batch.join(inv, "invoice_id", "left")
            .groupBy(F.date_trunc("hour", "recorded_at").alias("window_start"))
            .agg(
                F.count(F.lit(1)).alias("lines"),
                F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
                F.count_if(late).alias("late_lines"),
            )
        )
        _overwrite_batch(wh, "arrivals_by_hour", hourly, batch_id)

    run_available(lines.dropDuplicates(["id"]), checkpoint, handle)
    counts = [F.sum(c).cast("bigint").alias(c) for c in ("lines", "units", "late_lines")]
    return wh.table("arrivals_by_hour").groupBy("window_start").agg(*counts)


# ----------------------------------------------------- warehouse refresh
def stream_daily_refresh(
    invoices: DataFrame, src: Sources, wh: Warehouse, checkpoint: str, as_of: dt.date, seed: int = loads.DEFAULT_SEED
) -> DataFrame:
    """Reload every sale day that newly arrived invoices touch, from the current sources.

    Each batch recomputes its days from ``src`` (the current snapshots), so
    a replayed batch rewrites the same rows and nothing is added twice.
    Tables that are kept whole are written once per run: clients, products
    and branches before the first batch, client-product totals after the last.
    Returns the warehouse summary.
    """
    wh.create()
    loads.load_undated_dimensions(wh, src, as_of)

    def handle(batch: DataFrame, batch_id: int) -> None:
        loads.reload_day_facts(wh, src, batch.select("invoice_date", "client_id"), seed)

    run_available(invoices, checkpoint, handle)
    loads.fact_client_product_load(wh, src)
    return wh.summary()

