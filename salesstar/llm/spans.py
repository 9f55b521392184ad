"""What the span finders share: one scan over all texts that yields marked passages."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstar.llm.text import slices

Span = tuple[str, int, int, float]  # kind, start, end (code points, end exclusive), confidence

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])


def find_in_texts(docs: DataFrame, find: Callable[[str], list[Span]], id_col: str, text_col: str) -> DataFrame:
    """doc_id and spans for every row: whole texts, null as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [
                [dict(zip(("kind", "start", "end", "score"), s)) for s in find(text)] if text else []
                for text in batch.column(1).to_pylist()
            ]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(_SPAN))], names=["doc_id", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, spans array<struct<kind:string,start:long,end:long,score:double>>"
    )


def count_of(kind: str) -> Column:
    """How many spans of ``kind`` the column ``spans`` holds."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def joined(spans: Column) -> Column:
    """The spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def span_digest(docs: DataFrame, base: tuple[str, ...]) -> DataFrame:
    """Per row: a count for each base kind, the hash of the base spans, and all spans as text."""
    own = F.filter("spans", lambda s: s["kind"].isin(*base))
    return docs.select(
        "doc_id", *[count_of(k) for k in base], F.sha2(joined(own), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )
