"""Language identification by a small convolutional network over bytes.

A text is read in windows of fixed length.  Filters of several widths slide
over each window, every filter keeps its largest response, and a softmax layer
turns these into language probabilities; a text's windows vote with their log
probabilities.  Bytes enter as indicators, so a filter of width w is w tables
of 256 responses, and running it means adding up table rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstar.llm.text import slices, utf8

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
SAMPLE = 8000
FEWEST = 12
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """``tables[i]`` holds, per offset of filter width i, one response row per byte."""

    languages: list[str]
    tables: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of every filter in every window, and where it is."""
        best, where = [], []
        for width, table in zip(WIDTHS, self.tables):
            n = windows.shape[1] - width + 1
            total = table[0][windows[:, :n]]
            for k in range(1, width):
                total += table[k][windows[:, k : k + n]]
            at = total.argmax(1)
            where.append(at)
            best.append(np.take_along_axis(total, at[:, None], 1)[:, 0])
        return np.concatenate(best, 1), np.concatenate(where, 1)

    def fast(self) -> list[tuple[int, np.ndarray, np.ndarray | None]]:
        """The same filters as tables over pairs of bytes: half as many additions."""
        made = []
        for width, table in zip(WIDTHS, self.tables):
            pair = (table[0][:, None] + table[1][None]).reshape(-1, FILTERS)
            rest = None if width == 2 else table[2] if width == 3 else (table[2][:, None] + table[3][None]).reshape(-1, FILTERS)
            made.append((width, pair, rest))
        return made

    def logits(self, best: np.ndarray) -> np.ndarray:
        z = np.maximum(best, 0) @ self.dense + self.bias
        z -= z.max(1, keepdims=True)
        return z - np.log(np.exp(z).sum(1, keepdims=True))


def cut_windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts in windows of ``WINDOW`` bytes, the last of each padded with 0, and each text's first window."""
    size = np.diff(bounds)
    count = np.maximum(1, -(-size // WINDOW))
    first = np.concatenate([[0], np.cumsum(count)])
    windows = np.zeros(first[-1] * WINDOW, np.uint8)
    shift = np.repeat(first[:-1] * WINDOW - bounds[:-1], size)
    windows[np.arange(len(data)) + shift] = data
    return windows.reshape(-1, WINDOW), first


def _score_windows(model: LanguageModel, fast: list, windows: np.ndarray) -> np.ndarray:
    out = np.empty((len(windows), len(model.languages)))
    for start in range(0, len(windows), 64):
        part = windows[start : start + 64]
        wide = part.astype(np.int32)
        pairs = wide[:, :-1] << 8 | wide[:, 1:]
        best = []
        for width, pair, rest in fast:
            n = WINDOW - width + 1
            total = pair.take(pairs[:, :n], axis=0)
            if rest is not None:
                total += rest.take((wide if width == 3 else pairs)[:, 2 : 2 + n], axis=0)
            best.append(total.max(1))
        out[start : start + 64] = model.logits(np.concatenate(best, 1))
    return out


def fit(windows: np.ndarray, label: np.ndarray, languages: list[str], passes: int = 10, rate: float = 0.01) -> LanguageModel:
    """Train on labelled windows with Adam; only the winning position of each filter gets a gradient."""
    random = np.random.default_rng(5)
    tables = [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    dense = random.normal(0, 0.3, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
    model = LanguageModel(languages, tables, dense, np.zeros(len(languages), np.float32))
    if not len(windows):
        return model
    weights = [*model.tables, model.dense, model.bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(passes):
        order = random.permutation(len(windows))
        for rows in np.array_split(order, len(order) // 64 + 1):
            if not len(rows):
                continue
            part = windows[rows]
            best, where = model.responses(part)
            error = np.exp(model.logits(best))
            error[np.arange(len(rows)), label[rows]] -= 1
            error /= len(rows)
            back = (error @ model.dense.T) * (best > 0)
            slopes = [np.zeros_like(t) for t in model.tables]
            for i, width in enumerate(WIDTHS):
                own = slice(i * FILTERS, (i + 1) * FILTERS)
                for k in range(width):
                    byte = np.take_along_axis(part, where[:, own] + k, 1)
                    np.add.at(slopes[i][k], (byte, np.arange(FILTERS)[None]), back[:, own])
            slopes += [np.maximum(best, 0).T @ error, error.sum(0)]
            step += 1
            for w, g, m, s in zip(weights, slopes, mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-7)
    return model


def train(docs: DataFrame, allowed: Column, limit: int = SAMPLE) -> LanguageModel:
    """Learn every value of ``lang`` from a sample of about ``limit`` documents, as many of each language.

    With very many languages the sample grows, as each has ``FEWEST`` documents or all it has.

    ``allowed`` says, from ``doc_id``, which rows may be learned from.  Rows
    are picked by a hash of their id, and one window at a hashed place in the
    text is used of each.
    """
    known = docs.filter(allowed & F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & (F.length("text") > 0))
    sizes = known.groupBy("lang").count().collect()  # one row per language
    languages = sorted(r["lang"] for r in sizes)
    if not languages:
        return fit(np.zeros((0, WINDOW), np.uint8), np.zeros(0, int), [UNKNOWN])
    share = max(limit / len(languages), FEWEST)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    chance = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, share / r["count"]))])
    window = F.substring(
        "text", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - WINDOW // 2, F.lit(1))).cast("int") + 1, WINDOW
    )
    rows = known.filter(draw < chance[F.col("lang")]).select("doc_id", "lang", window.alias("window"))
    rows = rows.limit(int(2 * share * len(languages)) + len(languages)).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["lang"], r["window"]))
    windows = [np.frombuffer(r["window"].encode()[:WINDOW].ljust(WINDOW, b"\0"), np.uint8) for r in rows]
    label = np.array([languages.index(r["lang"]) for r in rows], np.int64)
    return fit(np.stack(windows) if rows else np.zeros((0, WINDOW), np.uint8), label, languages)


def languages_of(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for every row.

    Every window of the text counts.  Null texts and texts without a letter
    get ``und`` and score 0.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    text = F.col(text_col).cast("string")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.when(text.rlike(r"\p{L}"), text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fast = model.fast()
        names = np.array(model.languages)
        for batch in slices(batches):
            windows, first = cut_windows(*utf8(batch.column(1)))
            mean = np.add.reduceat(_score_windows(model, fast, windows), first[:-1], axis=0) / np.diff(first)[:, None]
            likely = np.exp(mean - mean.max(1, keepdims=True))
            best = likely.argmax(1)
            known = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                [batch.column(0), pa.array(np.where(known, names[best], UNKNOWN)), pa.array(np.where(known, 1 / likely.sum(1), 0.0))],
                names=["doc_id", "lang_pred", "score"],
            )

    return texts.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
