"""The star-schema warehouse: one catalog database of Parquet tables.

Facts maintained one sale day at a time (``fact_visit``,
``fact_daily_sales``) are partitioned by ``date_id``, so a load rewrites only
the days it touches and a day filter prunes whole folders.  Dimensions and
the all-history client-product snapshot are rewritten whole.

Plain Parquet tables cannot be updated in place, and Spark refuses to
overwrite a table it is reading.  Every change is therefore computed into a
staging table first, checked there, and only then copied over the target
(or over the affected partitions).  The staging table is removed once the
copy has succeeded; a failure before that leaves the target untouched.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesstar.operators.keys import assign_ids, max_id
from salesstar.operators.merge import keep_ids, upsert
from salesstar.sources import tables as source_tables
from salesstar.sources.schemas import (
    NATURAL_KEYS,
    OPERATIONAL_TABLES,
    PARTITION_COLUMNS,
    SOURCE_SCHEMAS,
    WAREHOUSE_SCHEMAS,
)

WAREHOUSE_TABLES = tuple(WAREHOUSE_SCHEMAS)
FACT_TABLES = ("fact_visit", "fact_daily_sales", "fact_client_product")
# Drop order: facts before the dimensions and sources they refer to.
DROP_ORDER = (
    "fact_client_product",
    "fact_daily_sales",
    "fact_visit",
    "dim_client",
    "dim_product",
    "dim_branch",
    "dim_date",
    "invoice_line",
    "combo_product",
    "invoice",
    "combo",
    "client",
    "product",
)


# Name ending of a table that has been replaced and is about to be dropped.
_REPLACED = "__replaced"


class ValidationError(RuntimeError):
    """New rows broke a key or type rule; the target table was not changed."""


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def to_join(rows: DataFrame) -> DataFrame:
    """Stored ``rows`` to join new ones with; if there are none, Spark is told so and does not shuffle for the join."""
    return rows.limit(0) if rows.isEmpty() else rows


def archive_of(fact: str) -> str:
    """Name of the table that old days of ``fact`` are moved to."""
    return f"archive_{fact}"


def _partitions(table: str) -> tuple[str, ...]:
    """Partition columns of a table; an archive has those of its fact."""
    return PARTITION_COLUMNS.get(table.removeprefix("archive_"), ())


class Warehouse:
    """Handle on a warehouse database.

    ``location`` is the folder holding the database (a shared file system
    path on a cluster); ``id_buckets`` is the number of buckets used to hand
    out surrogate ids in parallel (default: the shuffle partition count).
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        id_buckets: int | None = None,
    ):
        self.spark = spark
        self.database = database
        self.location = location
        self.id_buckets = id_buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))

    # ------------------------------------------------------------------ DDL
    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def create(self, include_sources: bool = True) -> None:
        """Create the database and declare its tables, empty (existing ones are kept)."""
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")
        self._finish_switches()
        tables: dict[str, StructType] = {}
        if include_sources:
            tables.update({t: SOURCE_SCHEMAS[t] for t in OPERATIONAL_TABLES})
        tables.update(WAREHOUSE_SCHEMAS)
        for table, schema in tables.items():
            parts = PARTITION_COLUMNS.get(table, ())
            partitioned = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_ddl(schema)}) USING parquet{partitioned}"
            )

    def drop(self) -> None:
        """Drop the declared tables, facts first; the database goes too unless it holds other tables, e.g. archives."""
        for table in DROP_ORDER:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        if not self.tables():
            self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database}`")

    def tables(self) -> list[str]:
        return [r.tableName for r in self.spark.sql(f"SHOW TABLES IN `{self.database}`").collect()]

    # ---------------------------------------------------------------- reads
    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def last_id(self, table: str) -> int:
        """The largest id in use, archived rows included, so that a row brought back keeps an id of its own."""
        archive = archive_of(table)
        ids = [max_id(self.table(t)) for t in (table, archive) if t == table or t in self.tables()]
        return max(ids)

    def with_ids(self, rows: DataFrame, keys: Sequence[str], start_after: int, count: int | None = None) -> DataFrame:
        """Staged ``rows`` with fresh ids where they have none, numbered in tasks of bounded size.

        ``count`` is the number of rows, if known.
        """
        tasks = (rows.count() if count is None else count) // source_tables.LINES_PER_TASK
        return assign_ids(rows, keys, start_after, max(self.id_buckets, 8 * tasks), tasks=tasks)

    def columns(self, table: str) -> list[str]:
        return self.table(table).columns

    # --------------------------------------------------------------- writes
    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows (columns matched by name)."""
        rows.select(*self.columns(table)).write.insertInto(self.name(table))
        self.refresh(table)

    def refresh(self, table: str) -> None:
        """Drop cached file listings of ``table`` (writes may come from another session)."""
        self.spark.catalog.refreshTable(self.name(table))

    @contextlib.contextmanager
    def _stage(self, table: str, rows: DataFrame):
        stage = self.name(f"stage_{table}_{uuid.uuid4().hex[:10]}")
        rows.write.format("parquet").saveAsTable(stage)
        try:
            yield self.spark.table(stage)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {stage}")

    def stage(self, table: str, rows: DataFrame):
        """Materialise ``rows`` as a staging table for the duration of a ``with`` block."""
        return self._stage(table, rows)

    def _check(
        self,
        table: str,
        staged: DataFrame,
        keys: Sequence[str],
        check_unique: bool,
        required: Sequence[str] = (),
        rows: int | None = None,
    ) -> None:
        """Fail when a key or ``required`` column is null or, with ``check_unique``, when the id or the key repeats.

        All rules are evaluated by one pass over the staged rows.  Repeats are
        counted in tasks of bounded size; ``rows`` is the number of staged
        rows, if known.
        """
        if not keys:
            return
        has_id = "id" in staged.columns
        key_cols = (["id"] if has_id else []) + [k for k in keys if k != "id"]
        any_null = F.col(key_cols[0]).isNull()
        for k in [*key_cols[1:], *required]:
            any_null = any_null | F.col(k).isNull()
        rules = {"ids": ["id"]} if has_id else {}
        if list(keys) != ["id"]:
            rules["keys"] = list(keys)
        if not check_unique:
            result = staged.agg(F.count_if(any_null).alias("null_keys")).first().asDict()
        else:
            # one row per rule: its name, its columns (the shorter ones filled up) and whether a value is missing
            wide = max(map(len, rules.values()))
            parts = [[F.col(c) for c in columns] + [F.lit(None)] * (wide - len(columns)) for columns in rules.values()]
            marked = [F.struct(F.lit(rule).alias("rule"), *[c.alias(f"k{i}") for i, c in enumerate(p)]) for rule, p in zip(rules, parts, strict=True)]
            each = staged.select(any_null.alias("missing"), F.explode(F.array(*marked)).alias("key")).select("missing", "key.*")
            groups = ["rule", *[f"k{i}" for i in range(wide)]]
            tasks = len(rules) * (staged.count() if rows is None else rows) // source_tables.LINES_PER_TASK
            if tasks > 1:
                each = each.repartition(tasks, *groups)
            counted = each.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), F.count_if("missing").alias("missing"))
            repeats = [F.count_if((F.col("rule") == rule) & (F.col("n") > 1)).alias(rule) for rule in rules]
            first = F.when(F.col("rule") == next(iter(rules)), F.col("missing")).otherwise(0)
            result = counted.agg(F.sum(first).alias("null_keys"), *repeats).first().asDict()
        if result["null_keys"]:
            raise ValidationError(f"{table}: a key column is null in {result['null_keys']} new rows")
        for name in rules:
            if result.get(name):
                raise ValidationError(f"{table}: {name} repeat in the new rows")

    def replace(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str] = (),
        check_unique: bool = False,
        required: Sequence[str] = (),
        note: tuple[str, str] | None = None,
    ) -> None:
        """Replace the whole table by ``rows``: write a new version beside it, check it, then switch.

        A failed write or check leaves the table as it was.  If the switch
        itself is interrupted, :meth:`create` completes it.  A ``note`` (key
        and value) is stored with the new version, so it is there exactly if
        the rows are; read it with :meth:`note`.
        """
        version, old = f"{table}__next_{uuid.uuid4().hex[:10]}", f"{table}{_REPLACED}"
        self.spark.sql(f"CREATE TABLE {self.name(version)} LIKE {self.name(table)}")
        try:
            rows.select(*self.columns(table)).write.insertInto(self.name(version))
            self._check(table, self.table(version), keys, check_unique, required)
        except Exception:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(version)}")
            raise
        if note:
            self.spark.sql(f"ALTER TABLE {self.name(version)} SET TBLPROPERTIES ('{note[0]}' = '{note[1]}')")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(old)}")
        self.spark.sql(f"ALTER TABLE {self.name(table)} RENAME TO {self.name(old)}")
        self.spark.sql(f"ALTER TABLE {self.name(version)} RENAME TO {self.name(table)}")
        self.spark.sql(f"DROP TABLE {self.name(old)}")
        self.refresh(table)

    def note(self, table: str, key: str) -> str | None:
        """What :meth:`replace` noted on the table's present version."""
        found = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").filter(F.col("key") == key).first()
        return found["value"] if found else None

    def _finish_switches(self) -> None:
        """Bring back tables whose replacement stopped between the two renames."""
        present = set(self.tables())
        for old in sorted(t for t in present if t.endswith(_REPLACED)):
            table = old.removesuffix(_REPLACED)
            if table not in present:
                self.spark.sql(f"ALTER TABLE {self.name(old)} RENAME TO {self.name(table)}")

    def copy_days(self, table: str, target: str, days: Iterable[int]) -> None:
        """Copy day partitions to a table of the same form, replacing those days there."""
        (part,) = _partitions(table)
        days = sorted(set(days))
        if days:
            with self._dynamic_overwrite():
                # a file holds one day, so its rows need no shuffle to stay together
                rows = self.table(table).filter(F.col(part).isin(days))
                rows.write.insertInto(self.name(target), overwrite=True)
            self.refresh(target)

    def delete_days(self, table: str, days: Iterable[int]) -> None:
        """Delete the given day partitions."""
        (part,) = _partitions(table)
        days = sorted(set(days))
        for i in range(0, len(days), 500):
            specs = ", ".join(f"PARTITION ({part} = {v})" for v in days[i : i + 500])
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {specs}")
        self.refresh(table)

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        clear: Iterable[int] = (),
        check_unique: bool = True,
        detached: bool = False,
    ) -> None:
        """Replace the day partitions that ``rows`` fill, and empty the ``clear`` days left without rows.

        Rows are staged first, as a table cannot be overwritten while it is
        read.  ``detached`` rows read nothing of the table (they come from a
        staging table), so they are checked and written without another copy.
        """
        (part,) = _partitions(table)
        rows = rows.select(*self.columns(table))
        with contextlib.nullcontext(rows) if detached else self._stage(table, rows) as staged:
            filled = {r[0]: r[1] for r in staged.groupBy(part).count().collect()}  # a row per day
            self._check(table, staged, keys, check_unique, rows=sum(filled.values()))
            if filled:
                # one task writes a day, so a day is one file unless it is very large
                with self._dynamic_overwrite():
                    staged.hint("rebalance", part).write.insertInto(self.name(table), overwrite=True)
                self.refresh(table)
        self.delete_days(table, set(clear) - set(filled))

    def delete_where(
        self, table: str, condition: Column, lookup: DataFrame | None = None, on: str | None = None
    ) -> tuple[int, int]:
        """Delete the rows for which ``condition`` is true; a row whose condition is null stays.

        ``lookup`` (each ``on`` value once) is left-joined first, so that the
        condition can name its columns; unless it is very large, it is sent to
        the rows, which then stay where they are.  Only partitions that hold such rows
        are rewritten; a table without any is left as it is.  Returns the
        number of rows deleted and left.
        """
        rows = self.table(table)
        if lookup is not None:
            small = lookup.count() <= source_tables.BROADCAST_KEYS
            rows = rows.join(F.broadcast(lookup) if small else lookup, on, "left")
        gone, kept = F.coalesce(condition, F.lit(False)), rows.filter(~F.coalesce(condition, F.lit(False)))
        parts = _partitions(table)
        if parts:
            touched = {r[0]: r[1] for r in rows.filter(gone).groupBy(*parts).count().collect()}  # a row per partition
            deleted = sum(touched.values())
            if touched:
                self.replace_partitions(table, kept.filter(F.col(parts[0]).isin(list(touched))), (), touched, check_unique=False)
        else:
            deleted = rows.filter(gone).count()
            if deleted:
                self.replace(table, kept)
        return deleted, self.table(table).count()

    @contextlib.contextmanager
    def _dynamic_overwrite(self, session: SparkSession | None = None):
        """Overwrite only the partitions that are written, in ``session`` (a stream's batches have their own)."""
        key, conf = "spark.sql.sources.partitionOverwriteMode", (session or self.spark).conf
        before = conf.get(key, "static")
        conf.set(key, "dynamic")
        try:
            yield
        finally:
            conf.set(key, before)

    def upsert_table(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        update: Sequence[str],
        note: tuple[str, str] | None = None,
        detached: bool = False,
    ) -> None:
        """Upsert ``rows`` into an unpartitioned table with a surrogate id.

        Matched keys take the new values and keep their id; new keys get ids
        above the largest in use; unmatched target rows stay.  Only ``rows``
        are staged: the table itself is written once, and its other rows are
        not shuffled if ``rows`` are few enough to broadcast.  ``detached``
        rows come from a staging table, so they are cheap to look up twice.
        """
        current = to_join(self.table(table))
        start = self.last_id(table)
        known = source_tables.matching(current, rows, keys) if detached else current
        with self._stage(f"{table}_rows", keep_ids(known, rows.select(*keys, *update), keys)) as staged:
            new = staged.select(*keys)
            count = staged.count()
            small = count <= source_tables.BROADCAST_KEYS
            others = current.join(F.broadcast(new) if small else new, list(keys), "left_anti")
            merged = others.unionByName(self.with_ids(staged, keys, start, count))
            self.replace(table, merged, keys, note=note)

    def upsert_partitions(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        update: Sequence[str],
        days: Sequence[int] | None = None,
    ) -> None:
        """Upsert ``rows`` into a day-partitioned table, rewriting only the days they touch.

        ``days`` lists the partitions the rows can fall in, which lets the
        scan of the old rows prune folders; without it the touched days are
        read from the staged rows.
        """
        (part,) = _partitions(table)
        current = self.table(table)
        start = self.last_id(table)
        if days is not None:
            self._upsert_days(table, current, rows.select(*keys, *update), keys, update, list(days), start)
            return
        with self._stage(f"{table}_rows", rows.select(*keys, *update)) as staged_rows:
            touched = [r[0] for r in staged_rows.select(part).distinct().collect()]
            self._upsert_days(table, current, staged_rows, keys, update, touched, start)

    def _upsert_days(self, table, current, rows, keys, update, days, start) -> None:
        if not days:
            return
        (part,) = _partitions(table)
        old = to_join(current.filter(F.col(part).isin(days)))
        merged = upsert(old, rows, keys, update, keep=("id",))
        with self._stage(f"{table}_merge", merged) as staged:
            self.replace_partitions(table, self.with_ids(staged, keys, start), keys, detached=True)

    # -------------------------------------------------------------- reports
    def summary(self, tables: Sequence[str] = WAREHOUSE_TABLES) -> DataFrame:
        """One row per table: row_count, quantity_total and net_total (daily sales only)."""
        parts = []
        for table in tables:
            df = self.table(table)
            qty = F.sum("quantity_sold").cast("bigint") if "quantity_sold" in df.columns else F.lit(None).cast("bigint")
            net = (
                F.sum("net_amount").cast("decimal(18,2)")
                if table == "fact_daily_sales"
                else F.lit(None).cast("decimal(18,2)")
            )
            parts.append(
                df.agg(
                    F.lit(table).alias("table_name"),
                    F.count(F.lit(1)).alias("row_count"),
                    qty.alias("quantity_total"),
                    net.alias("net_total"),
                )
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def natural_key_violations(self) -> DataFrame:
        """Key values held by two or more rows, for every id and declared natural key."""
        parts = []
        for table in WAREHOUSE_TABLES:
            df = self.table(table)
            for keys in (("id",), NATURAL_KEYS.get(table)):
                if not keys:
                    continue
                text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])
                parts.append(
                    df.groupBy(*keys)
                    .agg(F.count(F.lit(1)).alias("row_count"))
                    .filter(F.col("row_count") > 1)
                    .select(F.lit(table).alias("table_name"), text.alias("key_value"), "row_count")
                )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
