"""Text quality by a linear classifier on n-gram indicators (naive Bayes support vectors).

Which byte trigrams occur in a text, whatever their number, are its features,
and so are immediate repeats of one word, by their length.  Each is scaled by the logarithm of how much likelier it is in good texts than
in poor ones, and a linear hinge-loss model is fitted on the scaled
indicators by dual coordinate descent.  The margin becomes a probability by a
logistic fit on the same sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstar.llm.labelled import labelled_sample, probability
from salesstar.llm.text import slices, utf8, word_hashes

BITS = 16
REPEATS = 8
SECTION = 4096
SIZE = (1 << BITS) + REPEATS
SAMPLE = 8000


def indicators(data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Sorted distinct feature numbers of each text."""
    seen = np.zeros(1 << BITS, bool)
    words, first = word_hashes(data, bounds)
    for a, b, c, d in zip(bounds[:-1], bounds[1:], first[:-1], first[1:]):
        breaks = np.flatnonzero(words[c + 1 : d] != words[c : d - 1]) if d > c else np.zeros(0, np.int64)
        longest = np.diff(np.concatenate([[-1], breaks, [d - c - 1]])).max() if d > c else 0
        # words repeated at least 4, 8, 16 ... times in a row
        repeats = np.arange(min(REPEATS, max(0, int(longest).bit_length() - 2))) + (1 << BITS)
        yield np.concatenate([_trigrams(data[a:b], seen), repeats])


def sections(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the sections that texts are read in, and each text's first section.

    Long texts hold most trigrams somewhere, so they are judged in sections of
    the length of an ordinary text.
    """
    count = np.maximum(1, -(-np.diff(bounds) // SECTION))
    first = np.concatenate([[0], np.cumsum(count)])
    step = np.arange(first[-1]) - np.repeat(first[:-1], count)
    starts = np.repeat(bounds[:-1], count) + step * np.repeat(np.diff(bounds) / count, count).astype(np.int64)
    return np.append(starts, bounds[-1]), first


def _trigrams(text: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Sorted distinct trigram codes; ``seen`` is an all-false table that stays so."""
    if len(text) < 3:
        return np.zeros(0, np.int64)
    wide = text.astype(np.uint32)
    codes = (wide[:-2] << np.uint32(16) | wide[1:-1] << np.uint32(8) | wide[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
    if len(codes) < 4096:
        return np.unique(codes).astype(np.int64)
    seen[codes] = True
    found = np.flatnonzero(seen)
    seen[found] = False
    return found


def _strengths(found: np.ndarray) -> np.ndarray:
    """Trigrams share a fixed total strength, repeats have their own."""
    return np.where(found < 1 << BITS, 1 / np.sqrt(max(1, len(found))), 1.0)


@dataclass
class QualityModel:
    """``weights`` per trigram, and the logistic fit of the margin."""

    weights: np.ndarray
    slope: float
    shift: float

    def margins(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        parts, first = sections(bounds)
        part = np.array([(self.weights[f] * _strengths(f)).sum() for f in indicators(data, parts)], float)
        return np.add.reduceat(part, first[:-1]) / np.diff(first) if len(part) else part

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return probability(self.slope * self.margins(data, bounds) + self.shift)


def _descend(rows: list[np.ndarray], values: list[np.ndarray], sign: np.ndarray, penalty: float, passes: int) -> np.ndarray:
    """Minimise half the squared weights plus ``penalty`` times the hinge losses, one dual variable at a time."""
    weights, dual = np.zeros(SIZE), np.zeros(len(rows))
    norms = np.array([(v * v).sum() for v in values])
    random = np.random.default_rng(3)
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            if norms[i]:
                slack = sign[i] * (weights[rows[i]] * values[i]).sum() - 1
                new = min(max(dual[i] - slack / norms[i], 0.0), penalty)
                if new != dual[i]:
                    weights[rows[i]] += (new - dual[i]) * sign[i] * values[i]
                    dual[i] = new
    return weights


def fit(rows: list[np.ndarray], label: np.ndarray, penalty: float = 1.0, passes: int = 12) -> QualityModel:
    """Fit on the indicators and 0/1 labels of a sample.

    With one class only, every score is close to that class.
    """
    positive = label == 1
    if not len(label) or positive.all() or not positive.any():
        return QualityModel(np.zeros(SIZE), 0.0, 4.0 if positive.any() else -4.0 if len(label) else 0.0)
    count = [
        1 + np.bincount(np.concatenate([r for r, p in zip(rows, positive) if p == side]), minlength=SIZE)
        for side in (True, False)
    ]
    ratio = np.log(count[0] / count[0].sum()) - np.log(count[1] / count[1].sum())
    values = [ratio[r] * _strengths(r) for r in rows]
    weights = _descend(rows, values, np.where(positive, 1.0, -1.0), penalty, passes)
    margin = np.array([(weights[r] * v).sum() for r, v in zip(rows, values)])
    slope, shift = _logistic(margin, positive)
    return QualityModel(weights * ratio, slope, shift)


def _logistic(margin: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities, by Newton steps with a small ridge."""
    x = np.stack([margin, np.ones_like(margin)], 1)
    beta = np.array([1.0, 0.0])
    target = np.where(positive, 1 - 1 / (positive.sum() + 2), 1 / ((~positive).sum() + 2))
    for _ in range(30):
        p = probability(x @ beta)
        beta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * beta)
    return max(float(beta[0]), 0.0), float(beta[1])


def train(docs: DataFrame, labels: DataFrame, allowed: Column, label: str = "quality", limit: int = SAMPLE) -> QualityModel:
    """Learn from at most ``limit`` labelled documents among the ``allowed`` ids.

    The executors turn the sampled texts into indicators; only those travel.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            data, bounds = utf8(batch.column(0))
            parts, first = sections(bounds)
            rows = [f.astype(np.uint32).tobytes() for f in indicators(data, parts)]
            owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
            yield pa.record_batch([pa.array(rows, pa.binary()), batch.column(1).take(pa.array(owner))], names=["found", "label"])

    sample = labelled_sample(docs, labels, label, allowed, limit).mapInArrow(run, "found binary, label int").collect()
    sample.sort(key=lambda r: (bytes(r["found"]), r["label"]))
    rows = [np.frombuffer(r["found"], np.uint32).astype(np.int64) for r in sample]
    return fit(rows, np.array([r["label"] for r in sample], np.int64))


def quality_scores(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and score (0 to 1, higher is better) for every row.

    Null, empty and very short texts get the score of a text without features.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([batch.column(0), pa.array(model.scores(*utf8(batch.column(1))))], names=["doc_id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that score at least ``least``."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at):
            yield batch.filter(pa.array(model.scores(*utf8(batch.column(at))) >= least))

    return docs.mapInArrow(run, docs.schema)
