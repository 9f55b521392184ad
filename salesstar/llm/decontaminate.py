"""Finding benchmark items inside documents, exact or slightly edited.

Edits leave some runs of characters as they were.  For every item the longest
run is chosen that survives the most edits allowed, at any places, with a
probability of at least ``RECALL``.  All runs of this length in the item are
looked up in every document, at every character, so the search depends neither
on words nor on the script.

A run found in both says where the rest of the item would be.  The edit
distance of these stretches is first bounded from below for thousands at once,
and then computed exactly for the few that are left.

Items travel to the executors in blocks of bounded size; each block is one
scan over all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.llm.text import slices

MIN_WORDS, MIN_BYTES = 6, 32
LONGEST_RUN = 12
BLOCK_BYTES = 16 << 20
MAX_EDITS = 0.2
RECALL = 0.98
PAIRS = 1 << 20
SLICE_BYTES = 4 << 20  # enough stretches at a time to compare them together
BATCH, FEW = 4096, 100
LETTERS = 128

# Scripts that put no blanks between words: Thai, Lao, Burmese, Khmer, Chinese and Japanese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def plain(text: str | None) -> str:
    """The text without differences of case, and with one blank for any white space."""
    return " ".join((text or "").casefold().split())


@lru_cache(maxsize=None)
def _lost(size: int, run: int, edited: float) -> float:
    """Probability that no ``run`` characters in a row stay whole, of ``size`` with this share edited."""
    whole = (1 - edited) ** run
    lost = [1.0] * run + [1 - whole]
    for n in range(run + 1, size + 1):
        lost.append(lost[n - 1] - lost[n - run - 1] * edited * whole)
    return lost[size]


@lru_cache(maxsize=None)
def run_length(size: int, edits: int, recall: float = RECALL) -> int:
    """Longest run that an item of ``size`` characters keeps after ``edits`` edits, with probability ``recall``.

    However the edits fall, one of the parts between them has the length that
    the search starts from.
    """
    run = min(LONGEST_RUN, max(1, size // (edits + 1)))
    while run < min(LONGEST_RUN, size) and _lost(size, run + 1, edits / size) <= 1 - recall:
        run += 1
    return run


def _runs(codes: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each of the ascending ``lengths``, a hash of the run that begins at each character."""
    hashed = codes
    for length in range(1, lengths[-1] + 1):
        if length > 1:
            hashed = hashed[:-1] * np.uint32(0x01000193) + codes[length - 1 :]
        if length in lengths:
            mixed = (hashed ^ hashed >> np.uint32(15)) * np.uint32(0x9E3779B1)
            yield length, mixed ^ mixed >> np.uint32(16)


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts as numbers, a line end behind each text, and where each text starts."""
    first = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return np.frombuffer("".join(f"{t}\n" for t in texts).encode("utf-32-le"), np.uint32), first


def best_match(item: str, text: str) -> tuple[int, int]:
    """Fewest edits between ``item`` and any stretch of ``text``, and where the first such stretch ends.

    The columns of the edit distance table are kept as bit vectors in two
    integers, one bit per character of the item.
    """
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    up, down, edits = full, 0, size
    best, end = size, 0
    for j, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up = down | ~(diagonal | up) & full
        right_down = up & diagonal
        edits += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up = right_down | ~(diagonal | right_up) & full
        down = right_up & diagonal
        if edits < best:
            best, end = edits, j
    return best, end


def fewest_edits(items: list[str], which: np.ndarray, codes: np.ndarray, starts: np.ndarray, steps: int) -> np.ndarray:
    """A lower bound of ``best_match`` for many stretches of ``steps`` characters at once.

    Stretch i begins at ``starts[i]`` in ``codes`` and is compared with item
    ``which[i]``.  Only ``LETTERS`` characters are told apart.  Items fill
    their row of 64-bit words from the top; the bits below match everything.
    """
    own, which = np.unique(which, return_inverse=True)
    sizes = np.array([len(items[i]) for i in own])
    words = -(-int(sizes.max()) // 64)
    letters, first = _codes([items[i] for i in own])
    row = np.repeat(np.arange(len(own)), sizes + 1)
    bit = np.arange(len(letters)) - first[row] + 64 * words - sizes[row]
    inside = bit < 64 * words
    row, bit, letters = row[inside], bit[inside], letters[inside] % LETTERS
    value = np.uint64(1) << (bit % 64).astype(np.uint64)
    item_bits = np.zeros((words, len(own)), np.uint64)
    np.bitwise_or.at(item_bits, (bit // 64, row), value)
    masks = np.repeat(~item_bits, LETTERS, axis=1)
    np.bitwise_or.at(masks, (bit // 64, row * LETTERS + letters), value)

    up = [b[which] for b in item_bits]
    down = [np.zeros(len(which), np.uint64) for _ in up]
    edits = sizes[which]
    best, base, one, last = edits.copy(), which * LETTERS, np.uint64(1), np.uint64(63)
    for step in range(steps):
        at = base + codes[np.minimum(starts + step, len(codes) - 1)] % LETTERS
        carry = more = less = np.zeros(len(which), np.uint64)
        for w in range(words):
            equal, u, d = masks[w].take(at), up[w], down[w]
            added = (equal & u) + u
            total = added + carry
            carry = ((added < u) | (total < added)).astype(np.uint64)
            diagonal = (total ^ u) | equal | d
            right_up, right_down = d | ~(diagonal | u), u & diagonal
            shifted_up, shifted_down = right_up << one | more, right_down << one | less
            more, less = right_up >> last, right_down >> last
            up[w], down[w] = shifted_down | ~(diagonal | shifted_up), shifted_up & diagonal
        edits = edits + more.astype(np.int64) - less.astype(np.int64)
        np.minimum(best, edits, out=best)
    return best


def stands_alone(item: str, text: str) -> bool:
    """Whether ``text`` holds ``item`` word for word, not as a part of longer words."""
    at = text.find(item)
    while at >= 0:
        edges = (text[at - 1 : at], item[0]), (item[-1], text[at + len(item) : at + len(item) + 1])
        if not any(a.isalnum() and b.isalnum() and not _UNSPACED.search(a + b) for a, b in edges):
            return True
        at = text.find(item, at + 1)
    return False


class ItemIndex:
    """Hashed runs of a block of items, ready to be looked up in documents."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float):
        items = [(i, t) for i, t in ((i, plain(t)) for i, t in items) if t]
        self.ids, self.items = [i for i, _ in items], [t for _, t in items]
        self.sizes = np.array([len(t) for t in self.items], np.int64)
        long = [t.count(" ") + 1 >= MIN_WORDS or len(t.encode()) >= MIN_BYTES for t in self.items]
        self.edits = np.where(long, (max_edits * self.sizes).astype(np.int64), 0)
        self.long = long
        runs = np.array([run_length(int(n), int(e)) for n, e in zip(self.sizes, self.edits)], np.int64)
        self.lengths = sorted(set(runs.tolist()))
        self.tables = {}
        if not items:
            return
        codes, first = _codes(self.items)
        owner = np.repeat(np.arange(len(items)), self.sizes + 1)
        offset = np.arange(len(codes)) - first[owner]
        for length, key in _runs(codes, self.lengths):
            own, at = owner[: len(key)], offset[: len(key)]
            rows = np.flatnonzero((runs[own] == length) & (at + length <= self.sizes[own]))
            rows = rows[np.argsort(key[rows], kind="stable")]
            bits = min(26, len(rows).bit_length() + 6)  # about one run in a hundred passes by chance
            known = np.zeros(1 << bits, bool)
            known[key[rows] >> np.uint32(32 - bits)] = True
            self.tables[length] = known, np.uint32(32 - bits), key[rows], own[rows], at[rows]

    def _stretches(self, codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, text and begin (in the text) of the stretches that share a run with an item.

        Begins that differ by no more than the edits allowed count as one.
        """
        found = [np.zeros(0, np.int64)]
        for length, key in _runs(codes, self.lengths):
            known, shift, keys, owner, offset = self.tables[length]
            at = np.flatnonzero(known[key >> shift])
            low, high = np.searchsorted(keys, key[at]), np.searchsorted(keys, key[at], side="right")
            at, low, count = at[low < high], low[low < high], (high - low)[low < high]
            done = np.cumsum(count)
            for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(done // PAIRS)) + 1):
                n = count[part]
                row = np.repeat(low[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
                place, item = np.repeat(at[part], n), owner[row]
                head = first[np.searchsorted(first, place, side="right") - 1]
                begin = np.maximum(place - offset[row] - head, 0)
                found.append(np.unique(item * len(codes) + head + begin // (self.edits[item] + 1)))
        item, place = np.divmod(np.unique(np.concatenate(found)), len(codes))
        text = np.searchsorted(first, place, side="right") - 1
        return item, text, (place - first[text]) * (self.edits[item] + 1)

    def find(self, texts: list[str | None]) -> Iterator[tuple[int, int, int]]:
        """(text, item id, edits) for each item that a text holds."""
        if not self.items or not texts:
            return
        texts = [plain(t) for t in texts]
        codes, first = _codes(texts)
        item, text, begin = self._stretches(codes, first)
        begin = np.maximum(begin - self.edits[item], 0)
        steps = self.sizes[item] + 3 * self.edits[item]
        order = np.argsort(steps, kind="stable")
        words = -(-self.sizes[item[order]] // 64)
        found: dict[tuple[int, int], int] = {}
        for same in np.split(order, np.flatnonzero(np.diff(words)) + 1):
            for part in np.split(same, range(BATCH, len(same), BATCH)):
                if len(part) > FEW:
                    least = fewest_edits(self.items, item[part], codes, first[text[part]] + begin[part], int(steps[part].max()))
                    part = part[least <= self.edits[item[part]]]
                for k in part.tolist():
                    i, t, a = int(item[k]), int(text[k]), int(begin[k])
                    if found.get((t, self.ids[i])) == 0:
                        continue
                    wanted = self.items[i]
                    if self.long[i]:
                        edits, _ = best_match(wanted, texts[t][a : a + int(steps[k])])
                    else:
                        edits = int(not stands_alone(wanted, texts[t][max(0, a - 1) : a + len(wanted) + 1]))
                    if edits <= self.edits[i]:
                        found[t, self.ids[i]] = min(edits, found.get((t, self.ids[i]), edits))
        yield from ((t, ident, edits) for (t, ident), edits in sorted(found.items()))


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, max_edits: float) -> Iterator[ItemIndex]:
    """The items in blocks of about ``BLOCK_BYTES``, one at a time on the driver."""
    items = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = items.filter(F.col("id").isNotNull() & F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for b in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).distinct().collect() if blocks > 1 else items.distinct().collect()
        yield ItemIndex([(r["id"], r["text"]) for r in block], max_edits)


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edits: float = MAX_EDITS,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """doc_id, item_id and edits, one row for each document row and item that it holds.

    An item is held when some stretch of the text is at most ``max_edits``
    edits per item character away from it, ignoring case and the kind of white
    space.  Items below both ``MIN_WORDS`` and ``MIN_BYTES`` are too short to tell
    an edit from another text: they are held only word for word.  Null texts
    hold nothing; empty tables give no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    found = None
    for index in _blocks(benchmark, item_id_col, item_text_col, max_edits):

        def run(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, size=SLICE_BYTES):
                rows = list(index.find(batch.column(1).to_pylist()))
                text, item, edits = zip(*rows) if rows else ((), (), ())
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(text, pa.int64())), pa.array(item, pa.int64()), pa.array(edits, pa.int32())],
                    names=["doc_id", "item_id", "edits"],
                )

        part = texts.mapInArrow(run, f"doc_id {kind}, item_id long, edits int")
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds no benchmark item."""
    at = docs.columns.index(text_col)
    for index in _blocks(benchmark, "item_id", "text", max_edits):

        def run(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, at, SLICE_BYTES):
                clean = np.ones(batch.num_rows, bool)
                clean[[text for text, _, _ in index.find(batch.column(at).to_pylist())]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
