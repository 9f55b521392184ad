"""Document fingerprints from the terms that tell documents apart (I-Match).

A term counts when its share of documents lies in a band: rarer terms are
slips and names, commoner ones say nothing.  The band's lower end also bounds
the lexicon: at most (mean distinct terms of a document) / ``LOW`` terms can
reach it, however many documents there are, so the lexicon can be broadcast.

One hash of all terms would change with every edit.  So the sorted distinct
terms of a text are hashed once for each of many random subsets of the
lexicon, of several sizes; texts that differ little agree on many subsets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from salesstar.llm.text import mix, slices, utf8, word_hashes

LOW, HIGH = 5e-4, 0.1
SUBSETS = 12
RATES = tuple(4.0**-k / 2 for k in range(6))
DIGITS = 4
FEWEST = 3
_FLUSH = 4_000_000
_BLOCK = 8192

_SEEDS = np.random.default_rng(11).integers(1, 2**63, (len(RATES), SUBSETS), dtype=np.uint64)
_LIMITS = np.array([int(r * 2**64) for r in RATES], np.uint64)


def _terms(data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    words, first = word_hashes(data, bounds)
    for a, b in zip(first[:-1], first[1:]):
        yield np.unique(words[a:b])


def lexicon(docs: DataFrame, low: float = LOW, high: float = HIGH, text_col: str = "text") -> np.ndarray:
    """Sorted hashes of the terms that occur in a share of all rows between ``low`` and ``high``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            term, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.record_batch([pa.array(term.view(np.int64)), pa.array(n)], names=["term", "n"])

        for batch in slices(batches, 0):
            for terms in _terms(*utf8(batch.column(0))):
                held.append(terms)
                size += len(terms)
            if size > _FLUSH:
                yield counted()
                held, size = [], 0
        if held:
            yield counted()

    rows = docs.count()
    counts = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "term long, n long")
    shared = counts.groupBy("term").agg(F.sum("n").alias("n")).filter(F.col("n").between(max(2, low * rows), high * rows))
    kept = shared.select("term").toArrow().column("term").to_numpy()
    return np.sort(kept.view(np.uint64))


def fingerprint(terms: np.ndarray, known: np.ndarray) -> str:
    """``DIGITS`` hexadecimal digits per subset, all zero where a subset holds none of the terms.

    A text with fewer than ``FEWEST`` terms of the lexicon is hashed with all its terms.
    """
    if len(known):
        at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
        inside = terms[known[at] == terms]
        terms = inside if len(inside) >= FEWEST else terms
    value = np.zeros(_SEEDS.size, np.uint64)
    for part in np.array_split(terms, len(terms) // _BLOCK + 1):
        drawn = mix(part[None, :] ^ _SEEDS.reshape(-1, 1))
        inside = drawn < np.repeat(_LIMITS, SUBSETS)[:, None]
        # few terms are in a subset, so only those are hashed again
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(drawn[inside] + np.uint64(1)), dtype=np.uint64)])
        ends = np.cumsum(inside.sum(1))
        value += np.diff(total[ends], prepend=total[:1])
    short = value >> np.uint64(64 - 4 * DIGITS)
    short = np.where((short == 0) & (value > 0), np.uint64(1), short)
    return "".join([f"{p:0{DIGITS}x}" for p in short.tolist()])


def fingerprints(texts: pa.Array, known: np.ndarray) -> pa.Array:
    """The fingerprint of every text; null and empty texts share one."""
    return pa.array([fingerprint(terms, known) for terms in _terms(*utf8(texts))], pa.string())


def with_fingerprints(docs: DataFrame, known: np.ndarray, columns: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint column for each text column: {new name: text column}.

    The text columns are dropped.  Null and empty texts share one fingerprint.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)  # bounded, see above
    others = [c for c in docs.columns if c not in columns.values()]
    texts = list(columns.values())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, len(others)):
            made = [fingerprints(batch.column(c), shared.value) for c in texts]
            yield pa.record_batch([*batch.columns[: len(others)], *made], names=[*others, *columns])

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others] + [f"`{c}` string" for c in columns]
    return docs.select(*others, *texts).mapInArrow(run, ", ".join(fields))


def likeness(a: str, b: str) -> Column:
    """How alike two fingerprint columns are, see :func:`compare`."""
    return F.pandas_udf(compare, DoubleType())(F.col(a), F.col(b))


def compare(a: pd.Series, b: pd.Series) -> pd.Series:
    """How alike the fingerprints of two columns are, row by row, from 0 to 1; null if either is.

    Within each subset size, the share of equal hashes among the subsets that
    hold terms of either text; the size with the highest share counts, since
    large subsets change with every edit.  Equal fingerprints give 1.
    """
    known = (a.notna() & b.notna()).to_numpy()
    left, right = _hashes(a[known]), _hashes(b[known])
    blank = b"0" * DIGITS
    own = (left != blank) | (right != blank)
    size = own.sum(2)
    share = np.where(size >= FEWEST, (own & (left == right)).sum(2) / np.maximum(size, 1), 0.0).max(1, initial=0.0)
    out = np.full(len(a), np.nan)
    out[known] = np.where((left == right).all((1, 2)), 1.0, share)
    return pd.Series(out).astype("Float64").where(known)


def _hashes(prints: pd.Series) -> np.ndarray:
    """The hashes of each fingerprint, by subset size."""
    return np.frombuffer("".join(prints).encode(), f"S{DIGITS}").reshape(-1, len(RATES), SUBSETS)
