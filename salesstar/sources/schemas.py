"""Declared schemas of the six source tables, the branch list and the warehouse.

Money is decimal, dates are ``date`` and arrival times are ``timestamp``.
Every key is a ``bigint``.  The warehouse facts keep the money widths of the
original star schema (``decimal(9,2)``); a value beyond them is an error.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(9, 2)
LIST_PRICE = DecimalType(6, 2)
LINE_DISCOUNT = DecimalType(4, 2)
WIDE_MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


PRODUCT = _schema(("id", LongType(), False), ("name", StringType(), False), ("price", LIST_PRICE, True))
COMBO = _schema(("id", LongType(), False), ("name", StringType(), False))
COMBO_PRODUCT = _schema(("product_id", LongType(), False), ("combo_id", LongType(), False))
CLIENT = _schema(
    ("id", LongType(), False),
    ("email", StringType(), True),
    ("name", StringType(), False),
    ("sex", StringType(), True),
    ("birth_date", DateType(), True),
)
INVOICE = _schema(
    ("id", LongType(), False),
    ("invoice_date", DateType(), False),
    ("total_amount", MONEY, False),
    ("client_id", LongType(), True),
    ("recorded_at", TimestampType(), False),
)
INVOICE_LINE = _schema(
    ("id", LongType(), False),
    ("unit_price", MONEY, True),
    ("discount", LINE_DISCOUNT, True),
    ("quantity", IntegerType(), True),
    ("product_id", LongType(), False),
    ("invoice_id", LongType(), False),
    ("recorded_at", TimestampType(), False),
)
BRANCH = _schema(
    ("id", LongType(), False),
    ("city", StringType(), False),
    ("state", StringType(), False),
    ("region", StringType(), False),
    ("country", StringType(), False),
)
NAME_POOL = _schema(("name", StringType(), False))

SOURCE_SCHEMAS: dict[str, StructType] = {
    "product": PRODUCT,
    "combo": COMBO,
    "combo_product": COMBO_PRODUCT,
    "client": CLIENT,
    "invoice": INVOICE,
    "invoice_line": INVOICE_LINE,
    "branch": BRANCH,
    "name_pool": NAME_POOL,
}

# The six operational tables the warehouse is loaded from.
OPERATIONAL_TABLES = ("product", "combo", "combo_product", "client", "invoice", "invoice_line")

# Primary keys of the operational tables.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "product": ("id",),
    "combo": ("id",),
    "combo_product": ("product_id", "combo_id"),
    "client": ("id",),
    "invoice": ("id",),
    "invoice_line": ("id",),
}

# Columns that may hold NULL; every other source column is required.
NULLABLE_COLUMNS: dict[str, tuple[str, ...]] = {"product": ("price",)}

# Declared text sizes, in characters.
TEXT_SIZES: tuple[tuple[str, str, int], ...] = (
    ("product", "name", 55),
    ("combo", "name", 55),
    ("client", "email", 65),
    ("client", "name", 55),
    ("client", "sex", 1),
)

# Foreign keys: child table, child column, parent table, parent column.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("invoice", "client_id", "client", "id"),
    ("invoice_line", "product_id", "product", "id"),
    ("invoice_line", "invoice_id", "invoice", "id"),
    ("combo_product", "product_id", "product", "id"),
    ("combo_product", "combo_id", "combo", "id"),
)

DIM_DATE = _schema(
    ("id", LongType(), False),
    ("calendar_date", DateType(), False),
    ("day", IntegerType(), False),
    ("month", IntegerType(), False),
    ("year", IntegerType(), False),
    ("day_name", StringType(), False),
    ("month_name", StringType(), False),
    ("day_of_week", IntegerType(), False),
)
DIM_BRANCH = BRANCH
DIM_CLIENT = _schema(
    ("id", LongType(), False),
    ("name", StringType(), True),
    ("sex", StringType(), True),
    ("birth_date", DateType(), True),
    ("age_band", StringType(), True),
)
DIM_PRODUCT = _schema(("id", LongType(), False), ("name", StringType(), False))
FACT_VISIT = _schema(
    ("id", LongType(), False),
    ("client_id", LongType(), False),
    ("date_id", LongType(), False),
    ("days_since_last_purchase", IntegerType(), True),
)
FACT_DAILY_SALES = _schema(
    ("id", LongType(), False),
    ("date_id", LongType(), False),
    ("product_id", LongType(), False),
    ("branch_id", LongType(), False),
    ("quantity_sold", IntegerType(), False),
    ("net_amount", MONEY, False),
    ("discount_amount", MONEY, False),
    ("avg_unit_price", MONEY, False),
)
FACT_CLIENT_PRODUCT = _schema(
    ("id", LongType(), False),
    ("client_id", LongType(), False),
    ("product_id", LongType(), False),
    ("quantity_sold", IntegerType(), False),
)

WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "dim_date": DIM_DATE,
    "dim_branch": DIM_BRANCH,
    "dim_client": DIM_CLIENT,
    "dim_product": DIM_PRODUCT,
    "fact_visit": FACT_VISIT,
    "fact_daily_sales": FACT_DAILY_SALES,
    "fact_client_product": FACT_CLIENT_PRODUCT,
}

# Facts maintained one sale day at a time are stored partitioned by day.
PARTITION_COLUMNS: dict[str, tuple[str, ...]] = {
    "fact_visit": ("date_id",),
    "fact_daily_sales": ("date_id",),
}

# Natural keys of the warehouse tables (besides each table's own id).
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "dim_date": ("calendar_date",),
    "fact_visit": ("client_id", "date_id"),
    "fact_daily_sales": ("date_id", "product_id"),
    "fact_client_product": ("client_id", "product_id"),
}
