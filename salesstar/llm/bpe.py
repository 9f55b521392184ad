"""Byte-pair encoding and decoding of whole texts with a public tokenizer's vocabulary.

A word starts as one part per byte.  ``ranks[i]`` is the rank of the merge
that would join parts i and i+1, in one contiguous list.  The smallest rank is
looked up by a scan, the boundary it stands for is deleted, and the ranks of
its two neighbours are refreshed, until no merge is left.  Words are short, so
a scan costs less than a queue would; words of more than ``SCANNED_PARTS``
parts use a queue of the same ranks, which gives the same parts.

Each worker keeps the ids of the words it has met, up to ``CACHED_WORDS``.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesstar.llm.text import slices

CACHED_WORDS = 300_000
SCANNED_PARTS = 200
DECODED_IDS = 1 << 18
NO_MERGE = 1 << 60

# Byte-level vocabularies write a byte as its own character where that is visible, and
# the other bytes as the characters from 256 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = dict(zip([*_VISIBLE, *sorted({*range(256)} - {*_VISIBLE})], map(chr, [*_VISIBLE, *range(256, 324)])))

# Texts of these characters are normalized and split here when a tokenizer has exactly
# these rules; all other texts are split by the tokenizer's own rules.
_WESTERN = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*+")
_WESTERN_WORDS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")
_WESTERN_RULES = (
    [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
    {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
)


class BytePairEncoder(dict):
    """The ids of words, as little-endian unsigned 32-bit numbers, found out when first asked for."""

    def __init__(self, path: str):
        self.rules = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        model = stated["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("unk_token"):
            raise ValueError(f"{path} holds no plain byte-pair vocabulary")
        self.vocab: dict[str, int] = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {(self.vocab[a] << 32) | self.vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [self.vocab[a + b] for a, b in pairs]
        added = {t["content"]: t["id"] for t in stated["added_tokens"]}
        self.added = {text: np.array([i], "<u4").tobytes() for text, i in added.items()}
        longest_first = sorted(map(re.escape, added), key=len, reverse=True)
        self.added_text = re.compile(f"({'|'.join(longest_first)})") if added else None
        splits = (stated["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        steps = (stated["normalizer"] or {}).get("normalizers")
        self.western = (steps, splits[0].get("pattern")) == _WESTERN_RULES
        self.letters = {t: i for t, i in self.vocab.items()} | added
        self.joined_bytes = stated["decoder"] is not None

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = np.array(self.merge(word), "<u4").tobytes()
        return ids

    def merge(self, word: str) -> list[int]:
        """Ids of one word, given in the vocabulary's letters."""
        marks = [*word[:-1], word[-1] + self.end]
        parts = [self.vocab[m] for m in marks if m in self.vocab]
        if len(parts) > SCANNED_PARTS:
            return self._merge_long(parts)
        find = self.ranks.get
        ranks = [find((a << 32) | b, NO_MERGE) for a, b in zip(parts, parts[1:])]
        while ranks:
            low = min(ranks)
            if low == NO_MERGE:
                break
            at = ranks.index(low)
            parts[at] = self.merged[low]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = find((parts[at - 1] << 32) | parts[at], NO_MERGE)
            if at < len(ranks):
                ranks[at] = find((parts[at] << 32) | parts[at + 1], NO_MERGE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order, with a queue of (rank, place) instead of scans."""
        n = len(parts)
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        queue: list[tuple[int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] >= 0:
                rank = self.ranks.get((parts[at] << 32) | parts[after[at]])
                if rank is not None:
                    heapq.heappush(queue, (rank, at))

        for i in range(n - 1):
            offer(i)
        while queue:
            rank, at = heapq.heappop(queue)
            gone = after[at]
            if parts[at] < 0 or gone < 0 or self.ranks.get((parts[at] << 32) | parts[gone]) != rank:
                continue  # one of the two parts has changed since
            parts[at], parts[gone] = self.merged[rank], -1
            after[at] = after[gone]
            if after[gone] >= 0:
                before[after[gone]] = at
            offer(at)
            offer(before[at])
        return [p for p in parts if p >= 0]

    def encode(self, text: str) -> bytes:
        """All ids of a text; the strings of added tokens stand for those tokens."""
        if self.added_text and "<" in text:
            return b"".join(self.added.get(part) or self._encode_plain(part) for part in self.added_text.split(text))
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        if self.western and _WESTERN.fullmatch(text):
            words = _WESTERN_WORDS.findall(text.lower())
            if not text.isascii():
                words = [w if w.isascii() else w.encode().decode("latin-1").translate(BYTE_LETTERS) for w in words]
        else:
            if self.rules.normalizer:
                text = self.rules.normalizer.normalize_str(text)
            words = [word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(text)]
        return b"".join(map(self.__getitem__, words))

    def token_texts(self) -> list[str]:
        """The vocabulary's text of each id."""
        texts = [""] * (max(self.letters.values()) + 1)
        for text, i in self.letters.items():
            texts[i] = text
        return texts


@lru_cache(maxsize=2)
def encoder(path: str) -> BytePairEncoder:
    """The encoder of a worker process, loaded once."""
    return BytePairEncoder(path)


def with_token_ids(docs: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` without ``text_col`` and with its token ids, an array, as ``ids_col``.

    Whole texts are encoded, however long; a null or empty text has no ids.
    Every row stays, repeated rows and rows without id included, and so do all
    other columns; one that is already called ``ids_col`` is replaced.  An
    empty table gives an empty result.  ``tokenizer`` is the path of a
    vocabulary file that every executor can read.
    """
    others = [c for c in docs.columns if c not in (text_col, ids_col)]
    rows = docs.select(F.struct(*others).alias("others") if others else F.lit(0).alias("others"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer)
        for batch in slices(batches):
            coded = [known.encode(text) if text else b"" for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, coded)]) // 4
            ids = np.frombuffer(b"".join(coded), "<i4")
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))], names=["others", "ids"])
        known.clear()  # the worker process lives on

    made = rows.mapInArrow(run, f"others {rows.schema['others'].dataType.simpleString()}, ids array<int>")
    return made.select(*[F.col("others")[c].alias(c) for c in others], F.col("ids").alias(ids_col))


def with_decoded_text(rows: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``rows`` with the text of the token ids in ``ids_col`` as ``text_col``.

    Byte-level vocabularies with a decoder give back their bytes as UTF-8.
    Vocabularies without one give the tokens' own texts, joined by blanks.
    Null or no ids give an empty text; an id outside the vocabulary is an error.
    """
    others = [c for c in rows.columns if c != text_col]
    kept = rows.select(F.struct(*others).alias("others"), F.coalesce(F.col(ids_col), F.array().cast("array<int>")).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer)
        texts = known.token_texts()
        if known.joined_bytes:
            byte_of = {letter: byte for byte, letter in BYTE_LETTERS.items()}
            tokens = pa.array([bytes(byte_of[c] for c in t) if all(c in byte_of for c in t) else t.encode() for t in texts], pa.binary())
        else:
            tokens = pa.array(texts, pa.string())
        for whole in batches:
            start = 0
            ends = np.cumsum(pc.list_value_length(whole.column(1)).to_numpy(zero_copy_only=False))
            while start < whole.num_rows:  # bounded in ids, or one longer text
                done = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, done + DECODED_IDS, side="right")))
                batch = whole.slice(start, stop - start)
                bounds = np.concatenate([[0], ends[start:stop] - done])
                spelled = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), tokens.take(batch.column(1).flatten()))
                decoded = pc.binary_join(spelled, b"" if known.joined_bytes else " ")
                if known.joined_bytes:
                    decoded = pa.array([t.decode("utf-8", "replace") for t in decoded.to_pylist()], pa.string())
                yield pa.record_batch([batch.column(0), decoded], names=["others", "decoded"])
                start = stop

    made = kept.mapInArrow(run, f"others {kept.schema['others'].dataType.simpleString()}, decoded string")
    return made.select(*[F.col("others")[c].alias(c) for c in others], F.col("decoded").alias(text_col))
