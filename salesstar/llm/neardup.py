"""Near-duplicate groups by MinHash, with sequential Bayesian pruning and exact confirmation.

A text's set is its distinct runs of five words (fewer words: the whole
sequence as one).  Texts are linked when the Jaccard similarity of their sets
is at least ``threshold``; a group is a connected component of links.

1. One scan turns each text into a set digest, MinHash band keys and a
   signature of one byte per hash function.  Equal digests form a class, and
   only one text of each class goes on, so copies cost nothing further.
2. Classes that share a band key are candidates.  First every class is
   compared with the smallest id in its bucket.  Buckets whose classes then
   belong to one group need no more work.  In the others every pair of
   classes from different groups is compared, in blocks of bounded size.
3. Comparing means reading the signatures in batches.  After each batch a
   pair is dropped when the posterior probability that its similarity reaches
   the threshold falls below ``miss``.  A block returns each class that has a
   surviving partner once, with the smallest id it hangs together with.
4. Classes that hang together form a cluster.  They are confirmed on their
   full sets, recomputed from the texts, again in blocks of bounded size.  A
   block returns only links that join two groups: fewer than it has classes.

No step emits the pairs inside a bucket, and nothing is capped: a large
bucket or cluster becomes more blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.llm.text import mix, slices, utf8, word_hashes
from salesstar.operators.components import connected_components

WIDTH = 5
BANDS, ROWS = 20, 5
HASHES = 512
BATCHES = (64, 128, 256, HASHES)
BLOCK_CLASSES = 1024
GROUP_SHINGLES = 4_000_000
BROADCAST_IDS = 1_000_000

_RANDOM = np.random.default_rng(7)
_FLIP = _RANDOM.integers(0, 2**32, HASHES, dtype=np.uint32)
_SCALE = _RANDOM.integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)


def shingles(words: np.ndarray, first: np.ndarray, width: int = WIDTH) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingle hashes; a text without words gives an empty set."""
    n = max(0, len(words) - width + 1)
    rolled = np.zeros(n, np.uint64)
    for k in range(width):
        rolled = (rolled ^ words[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        rolled ^= rolled >> np.uint64(29)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            yield np.unique(rolled[a : b - width + 1])
        elif b > a:
            whole = np.uint64(b - a)
            for w in words[a:b]:
                whole = mix(np.array([whole ^ w]) * np.uint64(0xA24BAED4963EE407))[0]
            yield np.array([whole], np.uint64)
        else:
            yield np.zeros(0, np.uint64)


def _minima(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values, one row per non-empty set and one column per hash function."""
    out = np.empty((HASHES, len(sets)), np.uint32)
    start = 0
    while start < len(sets):
        stop, size = start, 0
        while stop < len(sets) and (stop == start or size + len(sets[stop]) <= 1 << 15):
            size += len(sets[stop])
            stop += 1
        values = (np.concatenate(sets[start:stop]) >> np.uint64(32)).astype(np.uint32)
        heads = np.cumsum([0, *(len(s) for s in sets[start : stop - 1])])
        work = np.empty_like(values)
        for k in range(HASHES):
            np.bitwise_xor(values, _FLIP[k], out=work)
            np.multiply(work, _SCALE[k], out=work)
            out[k, start:stop] = work.min() if len(heads) == 1 else np.minimum.reduceat(work, heads)
        start = stop
    return out.T


_SIGNED = "doc_id long, n_shingles long, digest binary, bands array<long>, signature binary"


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = list(shingles(*word_hashes(*utf8(batch.column(1)))))
        full = [i for i, s in enumerate(sets) if len(s)]
        bands: list = [None] * len(sets)
        signature: list = [None] * len(sets)
        digest: list = [None] * len(sets)
        if full:
            low = _minima([sets[i] for i in full])
            keys = np.full((len(full), BANDS), 0, np.uint64)
            for r in range(ROWS):
                keys = mix((keys ^ low[:, r : BANDS * ROWS : ROWS]) * np.uint64(0x9E3779B97F4A7C15))
            keys = mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            short = mix(low.astype(np.uint64)).astype(np.uint8)
            for row, i in enumerate(full):
                bands[i], signature[i] = keys[row], short[row].tobytes()
                s = sets[i]
                halves = (np.bitwise_xor.reduce(mix(s + np.uint64(1))), mix(s ^ np.uint64(0x5555)).sum(), len(s))
                digest[i] = np.array(halves, np.uint64).tobytes()
        yield pa.record_batch(
            [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(digest, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
                pa.array(signature, pa.binary()),
            ],
            names=["doc_id", "n_shingles", "digest", "bands", "signature"],
        )


@lru_cache
def minimum_matches(threshold: float, miss: float) -> tuple[int, ...]:
    """Per signature batch, the fewest equal bytes at which a pair stays a candidate.

    With a uniform prior on the similarity, fewer matches leave a posterior
    probability below ``miss`` that the similarity reaches ``threshold``.
    """
    similarity = (np.arange(20_000) + 0.5) / 20_000
    equal = similarity + (1 - similarity) / 256  # different minima share a byte once in 256
    least = []
    for n in BATCHES:
        for m in range(n + 1):
            log = m * np.log(equal) + (n - m) * np.log1p(-equal)
            weight = np.exp(log - log.max())
            if weight[similarity >= threshold].sum() >= miss * weight.sum():
                least.append(m)
                break
    return tuple(least)


def _alike(a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray, least: tuple[int, ...]) -> np.ndarray:
    """Which of the pairs (a[left], b[right]) of signatures survive every batch."""
    alive = np.arange(len(left))
    matches = np.zeros(len(left), np.int32)
    start = 0
    for stop, need in zip(BATCHES, least):
        keep = []
        for part in np.array_split(alive, len(alive) // 50_000 + 1):
            matches[part] += (a[left[part], start:stop] == b[right[part], start:stop]).sum(1, dtype=np.int32)
            keep.append(part[matches[part] >= need])
        alive, start = np.concatenate(keep), stop
    return alive


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, HASHES)


def _prune_pairs(least: tuple[int, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                every = np.arange(batch.num_rows)
                alive = _alike(_signatures(batch.column(2)), _signatures(batch.column(3)), every, every, least)
                yield batch.select([0, 1]).take(pa.array(alive))

    return run


def _smallest_reachable(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``label``, one place per member, lowered until both ends of every pair have the same."""
    while True:
        low = np.minimum(label[left], label[right])
        lower = label.copy()
        np.minimum.at(lower, left, low)
        np.minimum.at(lower, right, low)
        lower = lower[lower]
        if np.array_equal(lower, label):
            return label
        label = lower


def _prune_block(least: tuple[int, ...]):
    """Classes of one block with a partner from another group that is alive after all batches.

    Each is returned as b, with the first class it hangs together with as a.
    """

    def run(table: pa.Table) -> pa.Table:
        ids, group, side = (table.column(c).to_numpy() for c in ("id", "component", "side"))
        signature = _signatures(table.column("signature").combine_chunks())
        rows, columns = np.flatnonzero(side != 2), np.flatnonzero(side != 1)
        label = np.arange(len(ids))
        for part in np.array_split(rows, max(1, len(rows) * len(columns) // 500_000)):
            left, right = np.nonzero(group[part][:, None] != group[columns][None, :])
            left, right = part[left], columns[right]
            if (side == 0).any():  # one chunk against itself: each pair once
                once = left < right
                left, right = left[once], right[once]
            alive = _alike(signature, signature, left, right, least)
            label = _smallest_reachable(label, left[alive], right[alive])
        found = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"a": ids[label[found]].astype(np.int64), "b": ids[found].astype(np.int64)})

    return run


def _only(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in the checkpointed ``ids``: broadcast if few, else shuffled."""
    ids = ids.withColumnRenamed(ids.columns[0], key)
    return df.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, key, "left_semi")


def _with_signatures(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().checkpoint()
    known = _only(signed.select("doc_id", "signature"), ids, "doc_id").dropDuplicates(["doc_id"])
    return (
        pairs.join(known.select(F.col("doc_id").alias("a"), F.col("signature").alias("signature_a")), "a")
        .join(known.select(F.col("doc_id").alias("b"), F.col("signature").alias("signature_b")), "b")
        .select("a", "b", "signature_a", "signature_b")
    )


def _text_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, the rest) with the text replaced by its set."""
    for batch in slices(batches):
        sets = [s.tobytes() for s in shingles(*word_hashes(*utf8(batch.column(1))))]
        yield pa.record_batch(
            [batch.column(0), pa.array(sets, pa.binary()), *batch.columns[2:]],
            names=["doc_id", "shingles", *batch.schema.names[2:]],
        )


def confirm_links(texts: DataFrame, pairs: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity of ``percent`` in a hundred.

    ``texts`` has doc_id and text, ``sizes`` doc_id and n_shingles.  Each set
    travels once to every partner ``a`` it is checked against; the partners of
    an ``a`` are spread over as many groups as their total size asks for.
    """
    weighed = pairs.join(sizes.select(F.col("doc_id").alias("b"), "n_shingles"), "b")
    parts = weighed.groupBy("a").agg(
        F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).cast("int").alias("parts")
    )
    part = F.pmod(F.xxhash64("b"), F.col("parts")).cast("int")
    visits = (
        pairs.join(parts, "a")
        .select(F.col("b").alias("doc_id"), "a", part.alias("part"))
        .unionByName(
            parts.select(F.col("a").alias("doc_id"), "a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        )
        .checkpoint()
    )
    ids = visits.select("doc_id").distinct().checkpoint()
    sets = _only(texts, ids, "doc_id").mapInArrow(_text_sets, "doc_id long, shingles binary")

    def check(table: pa.Table) -> pa.Table:
        hub = table.column("a")[0].as_py()
        ids = table.column("doc_id").to_pylist()
        values = [np.frombuffer(v.as_py(), np.uint64) for v in table.column("shingles")]
        hubs = [v for i, v in zip(ids, values) if i == hub]
        linked = set()
        for i, v in zip(ids, values):
            for h in hubs if i != hub else ():
                both = len(np.intersect1d(h, v, assume_unique=True))
                if both and 100 * both >= percent * (len(h) + len(v) - both):
                    linked.add(i)
        return pa.table({"a": pa.array([hub] * len(linked), pa.int64()), "b": pa.array(sorted(linked), pa.int64())})

    return visits.join(sets, "doc_id").groupBy("a", "part").applyInArrow(check, "a long, b long")


def _joining_links(percent: int):
    """Links on the full sets of one block that join classes of different groups, at most one for each join."""

    def run(table: pa.Table) -> pa.Table:
        ids, group, side = (table.column(c).to_numpy() for c in ("id", "component", "side"))
        sets = [np.frombuffer(v.as_py(), np.uint64) for v in table.column("shingles")]
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        rows, columns = np.flatnonzero((side != 2) & (sizes > 0)), np.flatnonzero((side != 1) & (sizes > 0))
        held = np.concatenate([codes[starts[c] : starts[c] + sizes[c]] for c in columns]) if len(columns) else codes[:0]
        heads = np.cumsum(sizes[columns]) - sizes[columns]
        present = np.zeros(len(codes) + 1, np.uint8)
        group = group.copy()
        links = []
        for row in rows:
            if (group[columns] == group[row]).all():
                continue
            own = codes[starts[row] : starts[row] + sizes[row]]
            present[own] = 1
            both = np.add.reduceat(present[held], heads, dtype=np.int64)
            present[own] = 0
            alike = columns[100 * both >= percent * (sizes[row] + sizes[columns] - both)]
            for other in alike:
                if group[other] != group[row]:
                    links.append((ids[row], ids[other]))
                    group[group == group[other]] = group[row]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _links_in_clusters(texts: DataFrame, near: DataFrame, groups: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Exact links (a, b) between the ``groups`` that the classes in ``near`` belong to.

    Classes that hang together by the pairs (a, b) of ``near`` are a cluster.
    A large one is cut into chunks by the size of its sets, and each pair of
    chunks is one block.
    """
    clusters = connected_components(near).withColumnRenamed("component", "cluster")
    sizes = sizes.groupBy("doc_id").agg(F.sum("n_shingles").alias("size")).withColumnRenamed("doc_id", "id")
    members = (
        clusters.join(groups, "id", "left")
        .join(sizes, "id")
        .select("id", "cluster", F.coalesce("component", "id").alias("component"), "size")
        .checkpoint()
    )
    chunks = F.ceil(F.greatest(F.sum("size") / GROUP_SHINGLES, F.count(F.lit(1)) / BLOCK_CLASSES)).cast("int")
    dealt = _in_blocks(members.join(members.groupBy("cluster").agg(chunks.alias("chunks")), "cluster"), "cluster").checkpoint()
    ids = members.select("id").distinct().checkpoint()
    sets = _only(texts, ids, "doc_id").mapInArrow(_text_sets, "doc_id long, shingles binary").withColumnRenamed("doc_id", "id")
    return dealt.join(sets, "id").groupBy("cluster", "row", "column").applyInArrow(_joining_links(percent), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85, miss: float = 1e-4
) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``.

    ``component_id`` is the smallest id linked to the row, directly or through
    others; ``kept`` marks that document.  Texts are linked when their sets'
    intersection is at least ``percent`` hundredths of their union.

    A null, empty or blank text has an empty set and no links.  A row without
    id is not linked, has no ``component_id`` and is kept.  Rows that repeat
    an id count as one document.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    signed = texts.mapInArrow(_sign, _SIGNED).checkpoint()
    named = signed.filter(F.col("doc_id").isNotNull() & F.col("digest").isNotNull())
    least = minimum_matches(percent / 100, miss)

    classes = named.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")).drop("digest")
    banded = classes.select("id", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("last")).filter("hub < last")
    buckets = banded.join(shared.select("bucket", "hub"), "bucket").checkpoint()

    def survivors(pairs: DataFrame) -> DataFrame:
        return _with_signatures(pairs, named).mapInArrow(_prune_pairs(least), "a long, b long")

    sizes = named.select("doc_id", "n_shingles")
    copies = (
        named.join(classes_of(named), "digest").select(F.col("id").alias("a"), F.col("doc_id").alias("b")).filter("a != b")
    )
    stars = buckets.filter("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct().checkpoint()
    links = confirm_links(texts, survivors(stars).checkpoint(), sizes, percent).checkpoint()
    groups = connected_components(links)

    grouped = buckets.join(groups, "id", "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("component")
    ).checkpoint()
    near = _across_groups(grouped, named, least).distinct().checkpoint()
    links = links.unionByName(_links_in_clusters(texts, near, groups, sizes, percent)).unionByName(copies)
    groups = connected_components(links)
    component = F.coalesce("component", "doc_id")
    return (
        signed.select("doc_id", "n_shingles")
        .join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
        )
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """The rows of ``docs``, all columns, with one document of each group; of rows that repeat an id, one stays."""
    groups = near_duplicate_groups(docs, id_col, text_col, percent).select("doc_id", "kept").checkpoint()
    gone = groups.filter(~F.col("kept")).select(F.col("doc_id").alias(id_col)).distinct().checkpoint()
    kept = docs.join(F.broadcast(gone) if gone.count() <= BROADCAST_IDS else gone, id_col, "left_anti").select(docs.columns)
    repeated = groups.filter("doc_id is not null and kept").groupBy("doc_id").count().filter("count > 1")
    if repeated.isEmpty():
        return kept
    known = F.col(id_col).isNotNull()
    return kept.filter(known).dropDuplicates([id_col]).unionByName(kept.filter(~known))


def classes_of(named: DataFrame) -> DataFrame:
    """The smallest id of each set digest."""
    return named.groupBy("digest").agg(F.min("doc_id").alias("id"))


def _in_blocks(members: DataFrame, key: str) -> DataFrame:
    """Each member once for every block it belongs to: its chunk of the ``chunks`` of ``key`` meets all chunks.

    ``side`` is 1 for the chunk of the block's row, 2 for that of its column, and 0 where both are the same.
    """
    chunk = F.pmod(F.xxhash64("id", key), F.col("chunks")).cast("int")
    members = members.withColumn("chunk", chunk).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    return members.select(
        "id",
        "component",
        key,
        F.least("chunk", "other").alias("row"),
        F.greatest("chunk", "other").alias("column"),
        F.when(F.col("chunk") == F.col("other"), 0).when(F.col("chunk") < F.col("other"), 1).otherwise(2).alias("side"),
    )


def _across_groups(grouped: DataFrame, named: DataFrame, least: tuple[int, ...]) -> DataFrame:
    """Classes with surviving partners that share their bucket but not their group, as pairs (a, b) that hold them together.

    A bucket with many classes is cut into chunks, and each pair of chunks is
    one block, so no task holds more than two chunks.
    """
    mixed = (
        grouped.groupBy("bucket")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"))
        .filter("low != high")
        .select("bucket", F.ceil(F.col("n") / BLOCK_CLASSES).cast("int").alias("chunks"))
    )
    members = _in_blocks(grouped.join(mixed, "bucket"), "bucket")
    members = members.checkpoint()
    ids = members.select("id").distinct().checkpoint()
    known = _only(named.select("doc_id", "signature"), ids, "doc_id").dropDuplicates(["doc_id"])
    return (
        members.join(known.withColumnRenamed("doc_id", "id"), "id")
        .groupBy("bucket", "row", "column")
        .applyInArrow(_prune_block(least), "a long, b long")
    )
