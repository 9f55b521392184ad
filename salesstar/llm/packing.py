"""Packing tokenized documents into as few fixed-size sequences as possible.

Documents longer than a sequence are cut into full pieces and a rest.  What a
piece holds does not matter for packing, only its length, so the search works
on the number of pieces of each length: a table of at most ``capacity`` rows,
however large the corpus.  Bin completion takes the largest length left,
enumerates the undominated ways to fill the room beside it, and repeats the
chosen filling as often as the counts allow.  Its first descent takes the
best fit at every step and is the first incumbent; a later one is cut off
when the room it has wasted rules out fewer sequences than the incumbent.
While the incumbent is above the lower bound, a branch-and-bound search goes
back to earlier fillings and tries the others, for a bounded number of steps.
The pieces then look up their places in the resulting plan in parallel.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesstar.llm.text import slices

CAPACITY = 4096
END_ID = 1
CACHED_WORDS = 300_000
RANK_ROWS = 100_000
BRANCHES, TRIES = 16, 500
SEARCH_STEPS = 2_000_000


# Texts of printable ASCII and Latin-1 letters are lower-cased and split here, by the
# rule below, when the tokenizer's own rule is the same.
_PLAIN = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*+")
_PLAIN_WORDS = re.compile(r"[a-zß-öø-ÿ]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^\sa-zß-öø-ÿ0-9]+")
_SPLIT_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _byte_letters() -> dict[int, str]:
    """The visible letter that byte-level vocabularies write for each byte."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(others)}


class KnownWords(dict):
    """Ids of words, as bytes, found out when first asked for; starts afresh when full."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenize = tokenizer.model.tokenize
        self.letters = _byte_letters()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        shown = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        ids = self[word] = b"".join([t.id.to_bytes(4, "little") for t in self.tokenize(shown)])
        return ids


class WordEncoder:
    """Token ids of texts, encoding each distinct word once.

    Texts with other characters than ``_PLAIN``, and all texts of tokenizers
    that split by another rule, are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.words = KnownWords(self.tokenizer)
        rules = json.loads(self.tokenizer.to_str())
        steps = [s["type"] for s in (rules["normalizer"] or {}).get("normalizers", [])]
        splits = (rules["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        self.plain = steps == ["NFC", "Replace", "Lowercase"] and splits[0].get("pattern") == {"Regex": _SPLIT_RULE}

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if not self.plain or "<|" in text or not _PLAIN.fullmatch(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.words.__getitem__, _PLAIN_WORDS.findall(text.lower())))


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every piece; each document ends with ``END_ID``."""
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in slices(batches):
            row, piece, start, length, check = [], [], [], [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = encoder.encode(text or "") + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    row.append(i)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    check.append(zlib.crc32(part))
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array(row, pa.int64())),
                    pa.array(piece, pa.int32()),
                    *(pa.array(x, pa.int64()) for x in (start, length, check)),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )
        encoder.words.clear()  # the worker process lives on

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


@dataclass(frozen=True)
class Filling:
    """``times`` equal sequences, each holding ``count`` pieces of each ``length``."""

    times: int
    parts: tuple[tuple[int, int], ...]  # (length, count), longest first

    def waste(self, capacity: int) -> int:
        return capacity - sum(length * count for length, count in self.parts)


def _fillings(lengths: list[int], left: dict[int, int], room: int, tries: int) -> Iterator[list[int]]:
    """Undominated ways to fill ``room``, each with less waste than the one before.

    Longer pieces are tried first, so the first filling is the best fit, and a
    filling that only swaps a piece for shorter ones is no improvement and is
    never yielded.  ``tries`` bounds the search after the first filling.
    """
    best = room + 1
    used: dict[int, int] = {}
    chosen: list[int] = []
    shortest = lengths[0] if lengths else room + 1
    # each level holds the room left and the position of the next length to try
    stack = [(room, bisect_right(lengths, room) - 1)]
    while stack and (tries or best > room):
        tries -= best <= room
        space, at = stack.pop()
        while at >= 0 and used.get(lengths[at], 0) >= left[lengths[at]]:
            at -= 1
        if at < 0 or space < shortest:
            if space < best:
                best = space
                yield list(chosen)
                if not best:
                    return
            if chosen and stack:
                used[chosen.pop()] -= 1
            continue
        stack.append((space, at - 1))
        used[lengths[at]] = used.get(lengths[at], 0) + 1
        chosen.append(lengths[at])
        rest = space - lengths[at]
        stack.append((rest, min(at, bisect_right(lengths, rest) - 1)))


def plan_fillings(counts: dict[int, int], capacity: int = CAPACITY, efforts: tuple[int, ...] = (0, 200, 2000)) -> list[Filling]:
    """Fillings that hold ``counts`` pieces of each length in few sequences.

    Each of ``efforts`` is one descent, with so many steps to improve on the
    best fit at every filling.  Stops at the lower bound: all tokens over the
    capacity.
    """
    total = sum(length * n for length, n in counts.items())
    best: list[Filling] = []
    fewest = 0
    for effort in efforts:
        # more waste than this can't beat the incumbent
        spare = (fewest - 1) * capacity - total if best else None
        found = _descend(dict(counts), capacity, effort, spare)
        if found is not None and (not best or sum(f.times for f in found) < fewest):
            best, fewest = found, sum(f.times for f in found)
        if fewest * capacity - total < capacity:
            return best
    steps = SEARCH_STEPS
    while best and fewest * capacity - total >= capacity:
        found, steps = _backtrack(dict(counts), capacity, (fewest - 1) * capacity - total, steps)
        if found is None:
            break
        best, fewest = found, sum(f.times for f in found)
    return best


def _completions(left: dict[int, int], capacity: int, spare: int) -> tuple[list[Filling], int]:
    """Fillings around the largest length left that waste at most ``spare``, least waste first, and the steps taken.

    Each is repeated as often as the counts and ``spare`` allow.  Fillings with
    room for one more piece that they skipped are dominated and left out.
    """
    lengths = sorted(left, reverse=True)
    reach = [0]  # tokens in all pieces of the shorter lengths
    for length in reversed(lengths):
        reach.append(reach[-1] + length * left[length])
    reach.reverse()
    found, steps = [], 0
    # room left, next length to try, parts so far, shortest length of which a piece was skipped
    stack = [(capacity - lengths[0] * n, 1, ((lengths[0], n),), lengths[0] if n < left[lengths[0]] else capacity + 1)
             for n in range(1, min(left[lengths[0]], capacity // lengths[0]) + 1)]
    while stack and steps < TRIES:
        steps += 1
        room, at, parts, skipped = stack.pop()
        while at < len(lengths) and lengths[at] > room:
            at += 1
        if room - reach[at] > spare:
            continue
        if at == len(lengths):
            if room < skipped:
                times = min(left[length] // n for length, n in parts)
                found.append(Filling(min(times, spare // room) if room else times, parts))
            continue
        length = lengths[at]
        most = min(left[length], room // length)
        for n in range(most + 1):
            rest = room - n * length
            least = length if n < left[length] else skipped
            stack.append((rest, at + 1, (*parts, (length, n)) if n else parts, min(skipped, least)))
    found.sort(key=lambda f: f.waste(capacity))
    return found[:BRANCHES], steps + len(lengths)


def _backtrack(left: dict[int, int], capacity: int, spare: int, steps: int) -> tuple[list[Filling] | None, int]:
    """A plan that wastes at most ``spare``, if one is found within ``steps``, and the steps that remain."""
    plan: list[Filling] = []
    fillings, taken = _completions(left, capacity, spare)
    options = [iter(fillings)]
    while options and steps > 0:
        filling = next(options[-1], None)
        if filling is None:
            options.pop()
            if plan:
                last = plan.pop()
                spare += last.times * last.waste(capacity)
                for length, n in last.parts:
                    left[length] = left.get(length, 0) + n * last.times
            continue
        plan.append(filling)
        spare -= filling.times * filling.waste(capacity)
        for length, n in filling.parts:
            left[length] -= n * filling.times
            if not left[length]:
                del left[length]
        if not left:
            return plan, steps
        fillings, taken = _completions(left, capacity, spare)
        steps -= taken
        options.append(iter(fillings))
    return None, steps


def _descend(left: dict[int, int], capacity: int, effort: int, spare: int | None) -> list[Filling] | None:
    """Fill sequences around the largest length left until nothing is; None if it wastes more than ``spare``."""
    lengths = sorted(left)
    plan = []
    while lengths:
        largest = lengths[-1]
        left[largest] -= 1
        *_, choice = _fillings(lengths, left, capacity - largest, effort)
        left[largest] += 1
        parts = {largest: 1}
        for length in choice:
            parts[length] = parts.get(length, 0) + 1
        times = min(left[length] // n for length, n in parts.items())
        plan.append(Filling(times, tuple(parts.items())))
        for length, n in parts.items():
            left[length] -= n * times
            if not left[length]:
                del left[length], lengths[bisect_right(lengths, length) - 1]
        if spare is not None:
            spare -= times * plan[-1].waste(capacity)
            if spare < 0:
                return None
    return plan


def _places(plan: list[Filling]) -> np.ndarray:
    """One row per filling and length: length, first rank, first sequence, pieces per sequence, offset."""
    rows, used, sequence = [], {}, 0
    for filling in plan:
        offset = 0
        for length, count in filling.parts:
            rows.append((length, used.get(length, 0), sequence, count, offset))
            used[length] = used.get(length, 0) + count * filling.times
            offset += length * count
        sequence += filling.times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, a bounded share of them in any one task."""
    parts = pieces.count() // RANK_ROWS + 1
    spread = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sizes = spread.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    return (
        spread.withColumn("own", F.row_number().over(own) - 1)
        .join(shifts, ["length", "part"])
        .withColumn("rank", F.col("own") + F.col("shift"))
        .drop("part", "own", "shift")
    )


def pack(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece with its place: sequence_id, and offset in that sequence.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    Null and empty texts are documents of one token, ``END_ID``.  Repeated
    rows are packed as often as they occur; an empty table gives no rows.
    """
    pieces = tokenized_pieces(docs, tokenizer, capacity, id_col, text_col).checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    places = _places(plan_fillings(counts, capacity))
    keys = places[:, 0] << 44 | places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            at = places[np.searchsorted(keys, length << 44 | rank, side="right") - 1]
            turn = rank - at[:, 1]
            yield pa.record_batch(
                [*batch.columns[:-1], pa.array(at[:, 2] + turn // at[:, 3]), pa.array(at[:, 4] + turn % at[:, 3] * length)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    kind = pieces.schema["doc_id"].dataType.simpleString()
    return _ranked(pieces).select(*columns, F.col("rank").cast("long").alias("rank")).mapInArrow(
        place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
