"""Merge semantics of the warehouse tables, as DataFrame transforms.

They compute the *new content* of a table (or of the partitions being
replaced); writing it is the warehouse's job.  None of them collects data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key is not yet in ``target``: on a clash the old row wins.

    Append the result to the target to get ``INSERT IGNORE`` semantics.
    """
    return rows.join(target.select(*keys), list(keys), "left_anti")


def upsert(
    target: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    update: Sequence[str],
    keep: Sequence[str] = ("id",),
) -> DataFrame:
    """Content of ``target`` after an upsert of ``rows`` on ``keys``.

    Matched rows take the new value of every ``update`` column, even a NULL;
    ``keep`` columns (the surrogate id) stay as they were and are NULL for
    new rows.  Target rows without a match are kept unchanged: nothing is
    deleted.  ``rows`` must hold each key once.
    """
    t = target.select(*keys, *keep, *update).withColumn("_in_target", F.lit(True))
    r = rows.select(*keys, *update).withColumn("_in_rows", F.lit(True))
    joined = t.alias("t").join(r.alias("r"), list(keys), "full_outer")
    in_rows = F.col("r._in_rows").isNotNull()
    cols: list[Column] = [F.col(k) for k in keys]
    cols += [F.col(f"t.{c}").alias(c) for c in keep]
    cols += [F.when(in_rows, F.col(f"r.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in update]
    return joined.select(*cols)


def keep_ids(target: DataFrame, rows: DataFrame, keys: Sequence[str], id_col: str = "id") -> DataFrame:
    """``rows`` with the id their key already has in ``target`` (NULL when new)."""
    return rows.join(target.select(*keys, id_col), list(keys), "left")


def update_from_join(
    target: DataFrame, rows: DataFrame, on: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Matched target rows take ``columns`` from ``rows``; nothing is inserted.

    ``rows`` must hold each ``on`` key once.
    """
    r = rows.select(*on, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_matched", F.lit(True))
    joined = target.join(r, list(on), "left")
    out = [
        F.when(F.col("_matched").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        if c in columns
        else F.col(c)
        for c in target.columns
    ]
    return joined.select(*out)
