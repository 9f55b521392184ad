"""Comma-separated export and import of the visit fact.

The file has a header line, comma separators, LF line ends, unquoted
integers and the word NULL for a missing gap.  Reading applies the declared
schema and fails the whole read on a malformed row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

VISIT_CSV_SCHEMA = StructType(
    [
        StructField("id", LongType(), False),
        StructField("client_id", LongType(), False),
        StructField("date_id", LongType(), False),
        StructField("days_since_last_purchase", IntegerType(), True),
    ]
)

CSV_OPTIONS = {"header": "true", "sep": ",", "lineSep": "\n", "nullValue": "NULL", "quoteAll": "false"}


def csv_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder in the visit-file format, replacing an earlier export."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def csv_import(spark: SparkSession, path: str, schema: StructType = VISIT_CSV_SCHEMA) -> DataFrame:
    """Read a CSV folder written by :func:`csv_export`; a malformed row fails the read.

    Every column is parsed, whichever are used later, so counting the rows of
    a malformed file fails as well.
    """
    rows = (
        spark.read.schema(schema)
        .options(header="true", sep=",", lineSep="\n", nullValue="NULL", mode="FAILFAST", enforceSchema="false")
        .csv(path)
    )
    # always true, but it needs every column
    return rows.filter(F.length(F.concat_ws(",", *[F.col(c).cast("string") for c in rows.columns])) >= 0)
