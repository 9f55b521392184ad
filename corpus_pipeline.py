"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame.  ``run``
writes every stage's result as Parquet in the shared folder and reads it back
for the next, so a lost executor repeats one stage at most.  All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesstar.llm import decontaminate, neardup, packing, quality, secret_scan
from salesstar.llm.jobs import default_tokenizer, in_fold, table
from salesstar.session import run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.train(table(spark, folder, "documents"), table(spark, folder, "labels"), ~in_fold(3, 1))
    return quality.keep_good(docs, model)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of texts that are at least 80 % alike."""
    return neardup.without_near_duplicates(docs, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontaminate.without_leaks(docs, table(spark, folder, "benchmark"))


def mask_found_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in the texts by a mask."""
    return secret_scan.mask_secrets(docs, length_col="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_found_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = table(spark, folder, "documents")
    target = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
