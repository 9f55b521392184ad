"""Aligning the tokens that two tokenizers make of the same texts.

Both tokenizers cut the same bytes, so the tokens of either side cover a text
without gaps.  For every token start, an as-of join keyed by document finds
the other side's token that covers it.  The later start of two overlapping
tokens always lies inside the other token, so the matches of both directions
together are exactly the overlapping pairs, the links.  Offsets where tokens
of both sides end cut a text into groups.

How often two token ids are linked in the whole corpus is counted from the
links of each document, which are added up per document first.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesstar.llm.bpe import BYTE_LETTERS
from salesstar.llm.text import slices

BROADCAST_PAIRS = 2_000_000

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LONG_BLANK = re.compile(r"\s{50000}")  # more than the fast encoder's stack can take


class ByteLevelSide:
    """Ids and token bytes of a byte-level vocabulary; strings of special tokens are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        byte_of = {letter: byte for byte, letter in BYTE_LETTERS.items()}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in stated["model"]["vocab"].items()}
        self.tokens = np.full(max(ranks.values()) + 1, b"", object)
        for token, i in ranks.items():
            self.tokens[i] = token
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        self.fast = tiktoken.Encoding("byte level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [
            np.array(self.whole.encode(" " + t, add_special_tokens=False).ids, np.int64)
            if _LONG_BLANK.search(t)
            else self.fast.encode_to_numpy(" " + t).astype(np.int64)
            for t in texts
        ]


class PieceSide:
    """Ids and token bytes of a sentence-piece model, which adds the blank before a text itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.tokens = np.full(self.model.vocab_size(), b"", object)
        for i in range(len(self.tokens)):
            piece = self.model.id_to_piece(i)
            self.tokens[i] = bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode(texts, num_threads=1)]


@lru_cache(maxsize=1)
def _sides(a_path: str, b_path: str) -> tuple[ByteLevelSide, PieceSide]:
    return ByteLevelSide(a_path), PieceSide(b_path)


def _flat(ids: list[np.ndarray], sizes: np.ndarray) -> pd.DataFrame:
    """One row per token: its document in the batch, id, start and end; offsets run on over all documents."""
    counts = np.fromiter(map(len, ids), np.int64, len(ids))
    token = np.concatenate(ids)
    end = np.cumsum(sizes[token])
    return pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), counts), "id": token, "start": end - sizes[token], "end": end})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (in ``a``, in ``b``) of all overlapping tokens, each pair once."""
    left = a[["doc", "start"]].assign(a=np.arange(len(a)))
    right = b[["doc", "start"]].assign(b=np.arange(len(b)))
    covers_a = pd.merge_asof(left, right, on="start", by="doc")
    covers_b = pd.merge_asof(right, left, on="start", by="doc")
    later = covers_b["start"].to_numpy() > a["start"].to_numpy()[covers_b["a"].to_numpy()]  # equal starts are in covers_a
    covers_b = covers_b[later]
    return np.concatenate([covers_a["a"], covers_b["a"]]), np.concatenate([covers_a["b"], covers_b["b"]])


def _spelled_groups(a: pd.DataFrame, b: pd.DataFrame, shared: np.ndarray, n_docs: int, names: tuple[np.ndarray, ...]) -> list[str]:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``."""
    group_a, group_b = (np.searchsorted(shared, side["end"].to_numpy()) for side in (a, b))
    count_a, count_b = (np.bincount(g, minlength=len(shared)) for g in (group_a, group_b))
    out = np.empty(len(a) + len(b), object)
    comma, bar, semicolon = names
    last = np.zeros(len(a), bool)
    last[np.cumsum(count_a) - 1] = True
    tokens = a["id"].to_numpy()
    out[np.arange(len(a)) + (np.cumsum(count_b) - count_b)[group_a]] = np.where(last, bar[tokens], comma[tokens])
    last = np.zeros(len(b), bool)
    last[np.cumsum(count_b) - 1] = True
    tokens = b["id"].to_numpy()
    out[np.arange(len(b)) + np.cumsum(count_a)[group_b]] = np.where(last, semicolon[tokens], comma[tokens])
    ends = np.cumsum(np.bincount(a["doc"], minlength=n_docs) + np.bincount(b["doc"], minlength=n_docs)).tolist()
    return ["".join(out[start:end].tolist())[:-1] for start, end in zip([0, *ends], ends)]


def aligned_tokens(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, groups and links of every row.

    ``a_path`` is a byte-level vocabulary, ``b_path`` a sentence-piece model;
    every executor must be able to read them.  ``groups`` spells the ids of
    both sides by group: ``a1,a2|b1;a3|b2,b3``.  ``links`` holds each pair of
    linked ids with the number of its occurrences in the text.

    Whole texts are aligned.  A null or empty text, and one that a tokenizer
    does not give back byte for byte, has no tokens: counts of 0, no groups
    and no links.  Repeated rows and rows without id stay as they are.  An
    empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _sides(a_path, b_path)
        sizes = [np.fromiter(map(len, s.tokens), np.int64, len(s.tokens)) for s in sides]
        names = tuple(np.array([f"{i}{mark}" for i in range(max(map(len, sizes)))], object) for mark in ",|;")
        for batch in slices(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            coded = [s.encode(texts) for s in sides]
            for i, text in enumerate(texts):
                spaced = b" " + text.encode()
                if not text or any(b"".join(s.tokens[c[i]].tolist()) != spaced for s, c in zip(sides, coded)):
                    coded[0][i] = coded[1][i] = np.zeros(0, np.int64)
            a, b = (_flat(c, n) for c, n in zip(coded, sizes))
            shared = np.intersect1d(a["end"], b["end"], assume_unique=True)
            left, right = overlaps(a, b)
            width = [len(n) for n in sizes]
            doc = a["doc"].to_numpy()[left]
            pairs = (doc * width[0] + a["id"].to_numpy()[left]) * width[1] + b["id"].to_numpy()[right]
            pairs, times = np.unique(pairs, return_counts=True)
            n_docs = len(texts)
            ends = np.searchsorted(pairs // (width[0] * width[1]), np.arange(n_docs + 1))
            owner = a["doc"].to_numpy()[np.searchsorted(a["end"].to_numpy(), shared)]
            links = pa.StructArray.from_arrays(
                [pa.array(x.astype(np.int32)) for x in (pairs // width[1] % width[0], pairs % width[1], times)], ["a", "b", "times"]
            )
            yield pa.record_batch(
                [
                    batch.column(0),
                    *(pa.array(np.bincount(x, minlength=n_docs).astype(np.int64)) for x in (a["doc"], b["doc"], owner, doc)),
                    pa.array(_spelled_groups(a, b, shared, n_docs, names), pa.string()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), links),
                ],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run,
        f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, "
        "links array<struct<a:int,b:int,times:int>>",
    )


def with_link_counts(aligned: DataFrame, row_id: str) -> DataFrame:
    """``aligned`` without its links, with n_best and count_sum.

    The count of an id pair is the number of links between the two in all
    documents.  ``count_sum`` adds it up over a document's links; ``n_best``
    counts the links that no other pair with the same b exceeds.

    ``aligned`` must be a written table, as it is read several times, and
    ``row_id`` unique.  The most frequent ``BROADCAST_PAIRS`` pairs are
    broadcast; documents look up the rare ones that are left by a join.
    """
    links = aligned.select(row_id, F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.sum("times").alias("count"))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    known = counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best")).checkpoint()
    frequent, rare = known, None
    if known.count() > BROADCAST_PAIRS:
        frequent = known.orderBy(F.desc("count"), "a", "b").limit(BROADCAST_PAIRS).checkpoint()
        rare = known.join(F.broadcast(frequent.select("a", "b")), ["a", "b"], "left_anti")
    found = links.join(F.broadcast(frequent), ["a", "b"])
    if rare is not None:
        others = links.join(F.broadcast(frequent.select("a", "b")), ["a", "b"], "left_anti")
        found = found.unionByName(others.join(rare, ["a", "b"]))
    sums = found.groupBy(row_id).agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
    return aligned.drop("links").join(sums, row_id, "left").fillna(0, ["n_best", "count_sum"])
