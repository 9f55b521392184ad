"""Readers for the operational extracts and the shared cleaning steps.

Every reader applies the declared schema, so a file whose columns drift
fails at read time instead of loading wrong types.  Re-delivered rows are
exact copies sharing an id; ``dedup`` keeps one row per id.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstar.functions.expressions import line_net
from salesstar.sources.schemas import SOURCE_SCHEMAS

LINES_PER_TASK = 500_000
BROADCAST_KEYS = 3_000_000  # about 100 MB on each executor


def source_path(base: str, table: str) -> str:
    """Location of one table in a folder of ``<table>.parquet`` extracts."""
    return os.path.join(base, f"{table}.parquet") if "://" not in base else f"{base.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Read one source table from ``base`` with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(source_path(base, table))


class Sources:
    """Lazily read source tables of one extract folder, each once per job.

    ``overrides`` replaces a table by a DataFrame, e.g. invoices filtered to
    those recorded before a cut-off, or a micro-batch's view of the feed.
    """

    def __init__(self, spark: SparkSession, base: str | None, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            if self.base is None:
                raise KeyError(f"no source folder and no frame for {table}")
            self._frames[table] = read_source(self.spark, self.base, table)
        return self._frames[table]

    def with_tables(self, **frames: DataFrame) -> Sources:
        merged = dict(self._frames)
        merged.update(frames)
        return Sources(self.spark, self.base, merged)

    # Cleaned views shared by the facts.
    def invoices(self, condition=None) -> DataFrame:
        """Invoices once per id, optionally only those matching ``condition``.

        Copies of an id are identical, so the condition is applied before
        de-duplicating, where it reaches the Parquet scan.
        """
        raw = self["invoice"] if condition is None else self["invoice"].filter(condition)
        return dedup(raw)

    def lines(self) -> DataFrame:
        """Invoice lines once per id."""
        return dedup(self["invoice_line"])

    def sales_lines(self, condition=None) -> DataFrame:
        """Usable lines joined to their invoice (optionally filtered): see :func:`sales_lines`."""
        return sales_lines(self["invoice_line"], self.invoices(condition))


def dedup(df: DataFrame, keys: Iterable[str] = ("id",)) -> DataFrame:
    """One row per key.  Rows sharing a key are exact copies, so any one will do."""
    return df.dropDuplicates(list(keys))


def without_copies(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """The same as :func:`dedup` for a stored extract with few copies, without shuffling it whole.

    Only the keys and the copied rows move between tasks.  The other rows stay
    in the order of the extract, in which they also compress better.
    """
    keys = list(keys)
    copied = df.groupBy(*keys).count().filter("count > 1").select(*[F.col(k).alias(f"_copied_{k}") for k in keys]).checkpoint()
    if copied.count() > BROADCAST_KEYS:
        return dedup(df, keys)
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_copied_{k}")) for k in keys])
    once = df.join(F.broadcast(copied), same, "left_anti")
    return once.unionByName(dedup(df.join(F.broadcast(copied), same, "left_semi"), keys))


def matching(rows: DataFrame, wanted: DataFrame, keys: Iterable[str]) -> DataFrame:
    """The ``rows`` whose ``keys`` are among those of ``wanted``.

    Unless the wanted keys are very many, they are sent to the rows, which
    then stay where they are.  They are counted first, so ``wanted`` should be
    cheap to read.
    """
    keys = list(keys)
    wanted = wanted.select(*keys).distinct()
    return rows.join(F.broadcast(wanted) if wanted.count() <= BROADCAST_KEYS else wanted, keys, "left_semi")


def usable_lines(lines: DataFrame) -> DataFrame:
    """Lines that can be priced: quantity, unit price and discount all present."""
    return lines.filter(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & F.col("discount").isNotNull())


def sales_lines(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Usable lines of present invoices, with the invoice's date and client and the line net.

    ``invoices`` holds one row per id; ``lines`` may still hold re-delivered
    copies.  Copies share their invoice id, so they meet in the same
    partition of the join on invoice id and are dropped there, without a
    shuffle of their own.  Columns: line_id, invoice_id, product_id,
    quantity, unit_price, discount, net, invoice_date, client_id.

    A task sorts its lines and holds them while it drops copies.  Left alone,
    Spark sizes tasks by compressed bytes, and lines compress very well, so
    large extracts are dealt to tasks of about ``LINES_PER_TASK`` lines.
    """
    inv = invoices.select(F.col("id").alias("invoice_id"), "invoice_date", "client_id")
    priced = usable_lines(lines).select(
        F.col("id").alias("line_id"),
        "invoice_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount",
    )
    tasks = lines.count() // LINES_PER_TASK
    if tasks > 1:
        priced, inv = priced.repartition(tasks, "invoice_id"), inv.repartition(tasks, "invoice_id")
    sold = priced.join(inv, "invoice_id", "inner").dropDuplicates(["invoice_id", "line_id"])
    net = line_net(F.col("quantity"), F.col("unit_price"), F.col("discount")).alias("net")  # not shuffled
    return sold.select(*priced.columns, net, "invoice_date", "client_id")
