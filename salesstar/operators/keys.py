"""Surrogate keys: new rows get fresh ids above every id in use, old rows keep theirs.

New ids are dense and assigned without a global sort: rows are spread over
hash buckets by natural key, numbered inside each bucket, and each bucket is
shifted by the running total of the sizes of the buckets before it.  Only the
bucket-size table (one row per bucket) is gathered in one place, and it is
what gets broadcast, so its size is bounded by the bucket count, not by data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_ids(
    rows: DataFrame,
    keys: Sequence[str],
    start_after: int,
    buckets: int,
    id_col: str = "id",
    tasks: int = 1,
) -> DataFrame:
    """Fill NULL ``id_col`` values with distinct ids greater than ``start_after``.

    Rows that already have an id keep it.  The numbering is a pure function
    of the set of new keys, so a retried task or a re-run assigns the same
    ids.  ``keys`` must be unique among the rows.

    A task sorts the buckets that it numbers.  Ids and keys compress so well
    that Spark, which sizes tasks by bytes, puts millions of rows into one;
    give the number of ``tasks``, and several times as many buckets, for many rows.
    """
    known = rows.filter(F.col(id_col).isNotNull())
    fresh = rows.filter(F.col(id_col).isNull()).drop(id_col)
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets))
    fresh = fresh.withColumn("_bucket", bucket)
    sizes = fresh.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    if tasks > 1:
        fresh = fresh.repartition(tasks, "_bucket")
    fresh = fresh.withColumn("_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys)))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = fresh.join(F.broadcast(offsets), "_bucket").withColumn(
        id_col, F.lit(start_after) + F.col("_offset") + F.col("_rank")
    )
    return known.unionByName(numbered.drop("_bucket", "_rank", "_offset"))


def max_id(df: DataFrame, id_col: str = "id") -> int:
    """Largest id in use, 0 for an empty table (one scalar to the driver)."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0
