"""Table-wide key, null, length and reference checks on the source extracts.

Parquet tables do not enforce keys or NOT NULL, so each rule is a DataFrame
job that returns the violating rows.  Every check is one pass of scans,
aggregates and anti-joins; none collects rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.sources.schemas import (
    FOREIGN_KEYS,
    NULLABLE_COLUMNS,
    OPERATIONAL_TABLES,
    PRIMARY_KEYS,
    SOURCE_SCHEMAS,
    TEXT_SIZES,
)


# Every table after the tables it refers to.
PARENTS_FIRST = ("product", "combo", "client", "combo_product", "invoice", "invoice_line")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def key_text(*cols: str) -> F.Column:
    """Key parts as text joined by '|', 'NULL' for a null part."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


def required_columns(table: str) -> list[str]:
    nullable = set(NULLABLE_COLUMNS.get(table, ()))
    return [f.name for f in SOURCE_SCHEMAS[table].fields if f.name not in nullable]


def check_primary_key(df: DataFrame, table: str, keys: tuple[str, ...]) -> DataFrame:
    """Key values that are null in any part or held by two or more rows (copies count)."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(any_null | (F.col("row_count") > 1))
        .select(F.lit(table).alias("table_name"), key_text(*keys).alias("key_value"), "row_count")
    )


def check_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([check_primary_key(tables[t], t, PRIMARY_KEYS[t]) for t in OPERATIONAL_TABLES])


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows (copies once) whose non-null reference has no parent row."""
    parts = []
    for child, column, parent, parent_col in FOREIGN_KEYS:
        c = tables[child]
        first = c.columns[0]
        refs = c.filter(F.col(column).isNotNull()).select(first, column).distinct()
        parents = tables[parent].select(F.col(parent_col).alias(column))
        parts.append(
            refs.join(parents, column, "left_anti").select(
                F.lit(child).alias("child_table"),
                F.col(first).cast("string").alias("child_id"),
                F.lit(column).alias("column_name"),
                F.col(column).cast("bigint").alias("missing_value"),
            )
        )
    return _union(parts)


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null counts of required columns, one aggregate pass per table; zero counts are dropped."""
    parts = []
    for table in OPERATIONAL_TABLES:
        cols = required_columns(table)
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols])
            ).alias("s")
        ).select(F.lit(table).alias("table_name"), "s.column_name", F.col("s.null_count").cast("bigint").alias("null_count"))
        parts.append(stacked.filter(F.col("null_count") > 0))
    return _union(parts)


def check_type_bounds(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Stored text longer than its declared size, counted in code points without normalisation."""
    parts = []
    for table, column, size in TEXT_SIZES:
        n = F.char_length(F.col(column))
        parts.append(
            tables[table]
            .filter(F.col(column).isNotNull() & (n > size))
            .select(
                F.lit(table).alias("table_name"),
                F.col("id").cast("bigint").alias("id"),
                F.lit(column).alias("column_name"),
                F.lit(size).alias("declared_size"),
                n.cast("int").alias("actual_length"),
            )
            .distinct()
        )
    return _union(parts)


def source_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every rule broken by every source row, keyed by the row's first column as text.

    Rules: ``null`` (required column), ``too_long`` (declared text size),
    ``orphan`` (reference without parent), ``repeated`` (id on several
    rows).  Exact copies report each fault once.
    """
    parts = []
    sizes = {(t, c): s for t, c, s in TEXT_SIZES}
    for table in OPERATIONAL_TABLES:
        df = tables[table]
        first = df.columns[0]
        checks = []
        for c in required_columns(table):
            checks.append(F.when(F.col(c).isNull(), F.struct(F.lit("null").alias("rule"), F.lit(c).alias("column_name"))))
        for (t, c), s in sizes.items():
            if t == table:
                checks.append(
                    F.when(
                        F.char_length(F.col(c)) > s,
                        F.struct(F.lit("too_long").alias("rule"), F.lit(c).alias("column_name")),
                    )
                )
        faults = df.select(
            F.col(first).cast("string").alias("id"), F.explode(F.array_compact(F.array(*checks))).alias("f")
        ).select(F.lit(table).alias("table_name"), "id", "f.rule", "f.column_name")
        parts.append(faults)
        if "id" in df.columns:
            parts.append(
                df.groupBy("id")
                .count()
                .filter(F.col("count") > 1)
                .select(
                    F.lit(table).alias("table_name"),
                    F.col("id").cast("string").alias("id"),
                    F.lit("repeated").alias("rule"),
                    F.lit("id").alias("column_name"),
                )
            )
    orphans = check_foreign_keys(tables).select(
        F.col("child_table").alias("table_name"),
        F.col("child_id").alias("id"),
        F.lit("orphan").alias("rule"),
        "column_name",
    )
    parts.append(orphans)
    return _union(parts).distinct()


def judged_rows(tables: Mapping[str, DataFrame], keep: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """Each table's distinct rows with ``own_faults`` (array of text) and ``parent_fault``.

    An own fault is a null in a required column, a text beyond its declared
    size, or a reference to a row that was not delivered.  A row has a parent
    fault when a row that it names is refused, for either reason.  Parents
    are judged first, so one pass follows references through all levels.
    ``keep`` stores a judged table and returns it, so that it is worked out once.
    """
    sizes = {(t, c): s for t, c, s in TEXT_SIZES}
    judged: dict[str, DataFrame] = {}
    for table in PARENTS_FIRST:
        rows = tables[table].dropDuplicates(list(PRIMARY_KEYS[table]))
        columns = rows.columns
        faults = [F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in required_columns(table)]
        faults += [F.when(F.char_length(c) > s, F.lit(f"too_long {c}")) for (t, c), s in sizes.items() if t == table]
        refused = F.lit(False)
        for child, column, parent, key in FOREIGN_KEYS:
            if child == table:
                fine = F.size("own_faults") == 0
                known = judged[parent].groupBy(F.col(key).alias(column)).agg(
                    F.min(fine & ~F.col("parent_fault")).alias(f"_{column}")
                )
                rows = rows.join(known.filter(F.col(column).isNotNull()), column, "left")
                named = F.col(column).isNotNull()
                faults.append(F.when(named & F.col(f"_{column}").isNull(), F.lit(f"orphan {column}")))
                refused = refused | F.coalesce(named & ~F.col(f"_{column}"), F.lit(False))
        own = F.array_compact(F.array(*faults))
        judged[table] = keep(table, rows.select(*columns, own.alias("own_faults"), refused.alias("parent_fault")))
    return judged
