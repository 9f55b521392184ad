"""Toxicity by a word classifier that must not react to which group a text mentions.

The features are the distinct words of a text and their first letters.  Every
labelled text that mentions a group also gives a counterfactual: the same text
with each group name swapped for another.  A logistic model is fitted with a
penalty on the squared change of the score between the two, so group names
themselves carry no weight and neutral mentions stay neutral.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstar.llm.labelled import labelled_sample, probability, row_sums
from salesstar.llm.text import WHITE, mix, slices, utf8, word_hashes

BITS = 20
SAMPLE = 12_000
STEM_BYTES = 5

# Names of groups of people, by what sets the groups apart.
GROUPS = (
    ("women", "men", "girls", "boys", "mujeres", "hombres", "femmes", "hommes", "frauen", "männer"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "musulmanes", "cristianos", "juifs", "chrétiens", "muslime", "christen", "juden"),
    ("gay", "straight", "lesbian", "bisexual", "transgender", "homosexuales", "homosexuels", "homosexuelle"),
    ("black", "white", "asian", "african", "arab", "latino", "european", "immigrants", "refugees", "inmigrantes", "immigrés", "flüchtlinge"),
    ("disabled", "deaf", "blind", "elderly", "young", "discapacitados", "handicapés", "behinderte"),
)
_NEXT = {name: names[(i + 1) % len(names)] for names in GROUPS for i, name in enumerate(names)}
_NAMES = re.compile(r"\b(?:" + "|".join(map(re.escape, sorted(_NEXT))) + r")\b", re.I)

# Everything but letters ends a word here.
_LETTERS = np.full(256, 0x20, np.uint8)
for _first, _last in (("A", "Z"), ("a", "z")):
    _LETTERS[ord(_first) : ord(_last) + 1] = np.arange(ord(_first), ord(_last) + 1)
_LETTERS[0x80:] = np.arange(0x80, 0x100)


def swap_groups(text: str) -> str:
    """The text with every group name replaced by the next one of its kind."""
    return _NAMES.sub(lambda m: _NEXT.get(m[0].lower(), m[0]), text)


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, distinct in each text, and where each text's begin."""
    letters = _LETTERS[data]
    words, first = word_hashes(letters, bounds)
    inside = ~WHITE[letters]
    # a word's stem: the same bytes with everything from the sixth on blanked out
    run = np.zeros(len(letters), bool)
    if len(letters) > STEM_BYTES:
        run[STEM_BYTES:] = inside[STEM_BYTES:]
        for back in range(1, STEM_BYTES + 1):
            run[STEM_BYTES:] &= inside[STEM_BYTES - back : len(letters) - back]
    stems, first_stem = word_hashes(np.where(run, np.uint8(0x20), letters), bounds)
    shift = np.uint64(64 - BITS)
    found = []
    for a, b, c, d in zip(first[:-1], first[1:], first_stem[:-1], first_stem[1:]):
        found.append(np.unique(np.concatenate([words[a:b], mix(stems[c:d] + np.uint64(1))]) >> shift))
    sizes = [len(f) for f in found]
    return np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64), np.cumsum([0, *sizes])


@dataclass
class ToxicityModel:
    weights: np.ndarray
    shift: float

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        found, first = features(data, bounds)
        return probability(row_sums(self.weights[found], first) + self.shift)


def fit(
    rows: list[np.ndarray], swapped: list[np.ndarray | None], label: np.ndarray, ridge: float = 2e-4, fairness: float = 1.0, steps: int = 250
) -> ToxicityModel:
    """Logistic fit on feature numbers, 0/1 labels and counterfactuals (None where a text has none).

    With one class only, every score is close to that class.
    """
    weights = np.zeros(1 << BITS, np.float32)
    if not len(label) or label.min() == label.max():
        return ToxicityModel(weights, (4.0 if label[0] else -4.0) if len(label) else 0.0)
    # features seen in one text only can't be told from chance
    count = np.bincount(np.concatenate(rows), minlength=1 << BITS)
    used = np.flatnonzero(count >= (3 if len(rows) >= 1000 else 2))
    number = np.full(1 << BITS, -1)
    number[used] = np.arange(len(used))

    def packed(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        kept = [k[k >= 0] for k in (number[s] for s in sets)]
        return np.concatenate([np.zeros(0, np.int64), *kept]), np.cumsum([0, *map(len, kept)])

    at, first = packed(rows)
    size = np.diff(first)
    # a feature counts by how far its share of toxic texts is from chance
    toxic = np.bincount(at, np.repeat(label, size), len(used))
    chance = count[used] * label.mean()
    scale = np.abs(toxic - chance) / np.sqrt(chance * (1 - label.mean()) + 1)
    pairs = [i for i, s in enumerate(swapped) if s is not None]
    plain, plain_first = packed([rows[i] for i in pairs])
    other, other_first = packed([swapped[i] for i in pairs])
    balance = np.where(label == 1, 0.5 / (label == 1).mean(), 0.5 / (label == 0).mean())
    w, shift = np.zeros(len(used)), 0.0
    mean, square = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        error = balance * (probability(row_sums((scale * w)[at], first) + shift) - label) / len(label)
        slope = np.bincount(at, np.repeat(error, size), len(used))
        if pairs:
            change = fairness * (row_sums((scale * w)[plain], plain_first) - row_sums((scale * w)[other], other_first)) / len(pairs)
            slope += np.bincount(plain, np.repeat(change, np.diff(plain_first)), len(used))
            slope -= np.bincount(other, np.repeat(change, np.diff(other_first)), len(used))
        slope = np.append(scale * slope + ridge * w, error.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-5)
        w, shift = w - move[:-1], shift - move[-1]
    weights[used] = scale * w
    return ToxicityModel(weights, shift)


def train(docs: DataFrame, labels: DataFrame, allowed: Column, label: str = "toxic", limit: int = SAMPLE) -> ToxicityModel:
    """Learn from at most ``limit`` labelled documents among the ``allowed`` ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            texts = batch.column(0).to_pylist()
            changed = [swap_groups(t) if _NAMES.search(t) else None for t in texts]
            columns = []
            for side in (texts, changed):
                found, first = features(*utf8(pa.array(side, pa.string())))
                rows = [found[a:b].astype(np.uint32).tobytes() for a, b in zip(first[:-1], first[1:])]
                columns.append(pa.array([r if t is not None else None for r, t in zip(rows, side)], pa.binary()))
            yield pa.record_batch([*columns, batch.column(1)], names=["found", "swapped", "label"])

    sample = labelled_sample(docs, labels, label, allowed, limit).mapInArrow(run, "found binary, swapped binary, label int").collect()
    sample.sort(key=lambda r: (bytes(r["found"]), r["label"]))
    numbers = [[None if r[c] is None else np.frombuffer(r[c], np.uint32).astype(np.int64) for r in sample] for c in ("found", "swapped")]
    return fit(*numbers, np.array([r["label"] for r in sample], np.int64))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and score (0 to 1, higher is more toxic) for every row; null texts count as empty."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)  # its size is fixed by BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = shared.value.scores(*utf8(batch.column(1)))
            yield pa.record_batch([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, f"doc_id {kind}, score double")
