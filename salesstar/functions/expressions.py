"""Column expressions: date keys, calendar names, ages, money and repeatable draws.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation, except Unicode normalisation, which Spark lacks
and which runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The nine age bands of the client dimension, youngest first, with the upper
# age of each band.  Ages above 64, negative ages and unknown ages fall into
# the last band, "65+".
AGE_BANDS: tuple[tuple[str, int], ...] = (
    ("0-5", 5),
    ("6-12", 12),
    ("13-17", 17),
    ("18-24", 24),
    ("25-34", 34),
    ("35-44", 44),
    ("45-54", 54),
    ("55-64", 64),
)
OLDEST_BAND = "65+"
AGE_BAND_LABELS: tuple[str, ...] = tuple(label for label, _ in AGE_BANDS) + (OLDEST_BAND,)


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date`` or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_key(value: dt.date | str) -> int:
    """The ``yyyyMMdd`` integer key of a date."""
    d = as_date(value)
    return d.year * 10000 + d.month * 100 + d.day


def date_id(d: Column) -> Column:
    """``yyyyMMdd`` as a bigint, the id of a calendar day."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def date_from_id(key: Column) -> Column:
    """Inverse of :func:`date_id`."""
    return F.to_date(key.cast("string"), "yyyyMMdd")


def day_name(d: Column) -> Column:
    """Full English weekday name, e.g. ``Sunday``."""
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    """Full English month name, e.g. ``March``."""
    return F.date_format(d, "MMMM")


def age_years(birth: Column, as_of: Column) -> Column:
    """Whole years from ``birth`` to ``as_of``, counted down until the birthday.

    Computed on ``yyyyMMdd`` integers: someone born on 29 February is 17 on
    28 February of their 18th year and 18 on 1 March.
    """
    return ((date_id(as_of) - date_id(birth)) / 10000).cast("int")


def age_band(birth: Column, as_of: Column) -> Column:
    """Age band label on ``as_of``; unknown or future birth dates get ``65+``."""
    age = age_years(birth, as_of)
    expr = F.when(birth.isNull() | (birth > as_of), F.lit(OLDEST_BAND))
    for label, upper in AGE_BANDS:
        expr = expr.when(age <= upper, F.lit(label))
    return expr.otherwise(F.lit(OLDEST_BAND))


def line_net(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """Exact net of a line: quantity x unit price minus the discount amount."""
    return quantity.cast("decimal(10,0)") * unit_price - discount


def cents(amount: Column) -> Column:
    """A two-place decimal as a whole number of cents (exact)."""
    return (amount * 100).cast("bigint")


def money(whole_cents: Column) -> Column:
    """A whole number of cents as decimal(18,2) (exact)."""
    return (whole_cents.cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def mean_cents_rounded(sum_cents: Column, n: Column) -> Column:
    """Mean of ``n`` cent amounts rounded to a cent, halves away from zero, as decimal(9,2).

    Integer arithmetic avoids the intermediate rounding of ``avg`` on
    decimals, which can turn 1.00499998 into 1.01.
    """
    magnitude = F.floor((F.abs(sum_cents) * 2 + n) / (n * 2))
    signed = F.when(sum_cents < 0, -magnitude).otherwise(magnitude)
    return (signed.cast("decimal(20,0)") / F.lit(100)).cast("decimal(9,2)")


def draw(n: int | Column, seed: int, tag: str, *keys: Column) -> Column:
    """A repeatable uniform integer in ``[0, n)`` from the seed, a tag and row keys.

    The value depends only on its inputs, never on partitioning or task
    order: the first 15 hex digits of an MD5 digest read as a long, modulo n.
    Give each drawn column its own ``tag`` so draws are independent.
    """
    parts = [F.lit(str(seed)), F.lit(tag)] + [k.cast("string") for k in keys]
    h = F.conv(F.substring(F.md5(F.concat_ws("|", *parts)), 1, 15), 16, 10).cast("bigint")
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.pmod(h, n_col.cast("bigint"))


def uniform01(seed: int, tag: str, *keys: Column) -> Column:
    """A repeatable double in ``[0, 1)`` from the seed, a tag and row keys."""
    parts = [F.lit(str(seed)), F.lit(tag)] + [k.cast("string") for k in keys]
    h = F.conv(F.substring(F.md5(F.concat_ws("|", *parts)), 1, 13), 16, 10).cast("double")
    return h / F.lit(float(16**13))


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each string; nulls stay null."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def normalise_text(s: Column) -> Column:
    """Unicode NFC, outer blanks trimmed, inner blank runs collapsed, lower case."""
    return F.lower(F.trim(F.regexp_replace(nfc(s), r"\s+", " ")))
