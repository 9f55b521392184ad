"""Bounded samples of labelled documents, and the logistic function."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, allowed: Column, limit: int) -> DataFrame:
    """(text, label) of at most ``limit`` labelled rows, picked by a hash of their id.

    ``allowed`` says, from ``doc_id``, which ids may be learned from.  The
    picked labels are few by construction, so they are broadcast and the
    documents are read without a shuffle.  Null labels and ids are left out.
    """
    rows = labels.filter(allowed & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    rows = rows.select("doc_id", F.col(label).cast("int").alias("label")).distinct()
    picked = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id").select("text", "label")


def probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the slices of ``values`` between neighbouring ``bounds``; empty slices give 0."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]
