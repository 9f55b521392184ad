"""Ranked lexical search: the best documents for each item, by shared terms.

The index is partitioned by term.  Terms are dealt to ``OWNERS`` owners, the
rarest terms to the first, so that each holds about as many postings.  Bundles
of items travel through the owners one after the other.  A bundle carries a
sparse accumulator for each item, document -> score so far, and at each owner
it meets that owner's postings in a cogroup, which adds integer contributions.
After the last owner the ten highest scores of each item are selected.

A document leaves an accumulator only when its score, plus the most that the
owners still ahead can add, is below the item's tenth score so far.  It could
never be among the ten, so the result is that of scoring every document.

Bundles and postings are split by document into shards of bounded size, so a
very common term is spread over many tasks.  Items are read in blocks whose
terms fit into every task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesstar.llm.text import slices
from salesstar.session import run_dir

OWNERS = 4
BLOCK_TERMS = 200_000
SHARD_POSTINGS = 1_000_000
NO_ID = 2**63 - 1

# Letters, digits and all bytes of other scripts belong to terms; A-Z count as a-z.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text with repeats, as UTF-8."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """item_id and its distinct terms; rows that repeat an id are one item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [sorted(set(terms_of(t))) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.binary()))], names=["item_id", "terms"])

    kind = items.schema[id_col].dataType.simpleString()
    rows = items.select(F.col(id_col).alias("item_id"), F.col(text_col).cast("string").alias("text"))
    found = rows.mapInArrow(run, f"item_id {kind}, terms array<binary>")
    return found.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """row, doc_id, n (all terms with repeats), and the vocabulary's terms in the text with their occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column=2):
            n, terms, times = [], [], []
            for text in batch.column(2).to_pylist():
                words = terms_of(text)
                counts = Counter(words)
                shared = counts.keys() & vocabulary.keys()
                n.append(len(words))
                terms.append([vocabulary[t] for t in shared])
                times.append([counts[t] for t in shared])
            ints = pa.list_(pa.int32())
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.array(terms, ints), pa.array(times, ints)],
                names=["row", "doc_id", "n", "terms", "times"],
            )

    return docs.mapInArrow(run, "row long, doc_id long, n long, terms array<int>, times array<int>")


@dataclass(frozen=True)
class Plan:
    """What a task needs to know of a block: each item's terms by owner, and the statistics of terms and corpus."""

    items: list[list[np.ndarray]]  # term numbers by item and owner
    weights: np.ndarray
    ahead: np.ndarray  # by item and owner: the most that the owners after this one can add
    texts: int
    length: int
    top: int

    def contributions(self, terms: np.ndarray, times: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Integer share of a document's score that each of its terms gives."""
        size = 10 + 90 * n * self.texts // self.length
        return self.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * size))


def _owned(owners: np.ndarray, owner: int):
    """The postings of one owner's terms; documents without any of them are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, at = _lists(batch.column(4))
            times, _ = _lists(batch.column(5))
            own = owners[terms] == owner
            counts = np.bincount(at[own], minlength=batch.num_rows)
            bounds = pa.array(np.cumsum([0, *counts[counts > 0]]), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x[own])) for x in (terms, times)]
            rows = batch.select([0, 1, 2, 3]).take(pa.array(np.flatnonzero(counts)))
            yield pa.record_batch([*rows.columns, *lists], names=batch.schema.names)

    return run


def _lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and the row that each belongs to."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = whole.flatten().to_numpy(zero_copy_only=False)
    return values, np.repeat(np.arange(len(whole)), whole.value_lengths().to_numpy(zero_copy_only=False))


_BUNDLE = "shard int, item int, rows array<long>, ids array<long>, scores array<long>"


def _visit(plan: Plan, owner: int, floors: np.ndarray):
    """One shard of the bundles at one owner: add its postings and drop what can't reach the best."""

    def run(key: tuple, bundles: pa.Table, postings: pa.Table) -> pa.Table:
        terms, at = _lists(postings.column("terms"))
        times, _ = _lists(postings.column("times"))
        n = postings.column("n").to_numpy()
        gains = plan.contributions(terms, times.astype(np.int64), n[at])
        carried = [_lists(bundles.column(c)) for c in ("rows", "ids", "scores")]
        rows, where = np.unique(np.concatenate([postings.column("row").to_numpy(), carried[0][0]]), return_inverse=True)
        ids = np.empty(len(rows), np.int64)
        ids[where] = np.concatenate([postings.column("doc_id").to_numpy(), carried[1][0]])
        place, before = where[: len(n)][at], where[len(n) :]
        order = np.argsort(terms, kind="stable")
        terms, place, gains = terms[order], place[order], gains[order]
        first = np.searchsorted(terms, np.arange(len(plan.weights) + 1))
        slots = {item: i for i, item in enumerate(bundles.column("item").to_pylist())}
        cut = np.searchsorted(carried[0][1], np.arange(len(slots) + 1))
        out = []
        score = np.zeros(len(rows), np.int64)
        for item, owned in enumerate(plan.items):
            score[:] = 0
            if item in slots:
                span = slice(cut[slots[item]], cut[slots[item] + 1])
                score[before[span]] = carried[2][0][span]
            for term in owned[owner]:
                span = slice(first[term], first[term + 1])
                score[place[span]] += gains[span]
            found = np.flatnonzero(score)
            if not len(found):
                continue
            reached = score[found]
            floor = floors[item]
            if len(found) > plan.top:
                floor = max(floor, np.partition(reached, -plan.top)[-plan.top])
            alive = found[reached + plan.ahead[item, owner] >= floor]
            if len(alive):
                out.append((item, rows[alive], ids[alive], score[alive]))
        items, *values = zip(*out) if out else ((),) * 4
        longs = pa.list_(pa.int64())
        return pa.table(
            [pa.array([key[0].as_py()] * len(items), pa.int32()), pa.array(items, pa.int32()), *(pa.array(v, longs) for v in values)],
            names=["shard", "item", "rows", "ids", "scores"],
        )

    return run


def _plan(terms: list[list[int]], found: dict[int, tuple[int, int]], n_terms: int, texts: int, length: int, top: int) -> tuple[Plan, np.ndarray]:
    """The block's plan, and the owner of each term.  ``found``: documents and highest number of occurrences by term."""
    documents = np.array([found.get(t, (0, 0))[0] for t in range(n_terms)], np.int64)
    most = np.array([found.get(t, (0, 0))[1] for t in range(n_terms)], np.int64)
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * df + 1))) for df in documents.tolist()], np.int64)
    order = np.argsort(documents, kind="stable")
    owner = np.empty(n_terms, np.int64)
    owner[order] = np.minimum(OWNERS - 1, OWNERS * (np.cumsum(documents[order]) - documents[order]) // max(1, documents.sum()))
    peak = weights * (1_000_000_000 * most // (1000 * most + 80))  # a document's size is at least 10
    items, ahead = [], np.zeros((len(terms), OWNERS), np.int64)
    for i, own in enumerate(terms):
        own = np.array(own, np.int64)
        items.append([own[owner[own] == k] for k in range(OWNERS)])
        for k in range(OWNERS):
            ahead[i, k] = peak[own[owner[own] > k]].sum()
    return Plan(items, weights, ahead, texts, length, top), owner


def _search_block(docs: DataFrame, items: list, top: int) -> DataFrame:
    """item (its number in the block), rank, doc_id and score."""
    spark = docs.sparkSession
    vocabulary = {t: i for i, t in enumerate(sorted({bytes(t) for r in items for t in r["terms"]}))}
    path = run_dir(spark, "postings")
    _postings(docs, vocabulary).write.parquet(path)
    postings = spark.read.parquet(path)
    total = postings.agg(
        F.count(F.when(F.col("n") > 0, 1)).alias("texts"), F.sum("n").alias("length"), F.sum(F.size("terms")).alias("postings")
    ).first()
    shards = max(1, math.ceil((total["postings"] or 0) / SHARD_POSTINGS))
    spread = postings.select(F.explode(F.arrays_zip("terms", "times")).alias("p")).select("p.terms", "p.times")
    found = {r[0]: (r[1], r[2]) for r in spread.groupBy("terms").agg(F.count(F.lit(1)), F.max("times")).collect()}
    terms = [[vocabulary[bytes(t)] for t in r["terms"]] for r in items]
    plan, owners = _plan(terms, found, len(vocabulary), total["texts"] or 0, max(1, total["length"] or 0), top)

    dealt = postings.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int"))
    dealt = dealt.select("shard", "row", "doc_id", "n", "terms", "times")
    bundles = spark.createDataFrame([], _BUNDLE)
    floors = np.zeros(len(items), np.int64)
    for owner in range(OWNERS):
        visited = dealt.mapInArrow(_owned(owners, owner), dealt.schema)
        bundles = (
            bundles.groupBy("shard").cogroup(visited.groupBy("shard")).applyInArrow(_visit(plan, owner, floors), _BUNDLE).checkpoint()
        )
        if owner < OWNERS - 1:
            best = bundles.select("item", F.explode(F.slice(F.reverse(F.array_sort("scores")), 1, top)).alias("score"))
            ranked = best.withColumn("place", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"))))
            for r in ranked.filter(F.col("place") == top).collect():
                floors[r["item"]] = r["score"]
    hits = bundles.select("item", F.explode(F.arrays_zip("ids", "scores", "rows")).alias("hit")).select("item", "hit.*")
    order = Window.partitionBy("item").orderBy(F.desc("scores"), "ids", "rows")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(
        "item", "rank", F.when(F.col("ids") != NO_ID, F.col("ids")).alias("doc_id"), F.col("scores").alias("score")
    )


def best_documents(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    top: int = 10,
) -> DataFrame:
    """item_id, rank, doc_id and score of the ``top`` documents with the highest scores above 0 for each item.

    Terms are runs of letters, digits and non-ASCII characters in the whole
    text.  Rare terms weigh more, repeats count less and less, and long
    documents need more of them.  All arithmetic after the weights is on whole
    numbers, so the result does not depend on how the work is split.

    Equal scores are ordered by id, rows without id last.  Each row of
    ``docs`` is a document of its own, also when it repeats an id.  Rows of
    ``items`` that repeat an id are one item.  Items without terms, and all
    items when no document has terms, have no rows in the result.
    """
    spark = docs.sparkSession
    known = _item_terms(items, item_col, item_text_col).filter(F.size("terms") > 0).checkpoint()
    total = known.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = math.ceil(total / BLOCK_TERMS)
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.col(text_col).cast("string").alias("text"),
    )
    kind = known.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for block in range(blocks):
        part = known.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(part)], f"item int, item_id {kind}")
        found = _search_block(rows, part, top).join(F.broadcast(names), "item")
        result = result.unionByName(found.select("item_id", "rank", "doc_id", "score"))
    return result
