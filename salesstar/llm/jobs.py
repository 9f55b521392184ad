"""The corpus operators applied to the tables of a corpus folder.

Every job takes a Spark session and a folder that holds one
``<table>.parquet`` per table, and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstar.llm import alignment, bpe, decontaminate, language, neardup, packing, pii, quality, search, secret_scan, toxicity
from salesstar.llm.spans import span_digest
from salesstar.session import run_dir

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that is held out, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def default_tokenizer() -> str:
    """The word tokenizer in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a hash of the basic spans, and all spans."""
    return span_digest(pii.personal_data(table(spark, folder, "documents")), pii.BASE_KINDS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by a network trained on four of five folds."""
    docs = table(spark, folder, "documents")
    model = language.train(docs, ~in_fold(5, 0))
    return language.languages_of(docs, model).select("doc_id", in_fold(5, 0).alias("held_out"), "lang_pred", "score")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, a hash of the basic spans, and all spans."""
    return span_digest(secret_scan.secrets(table(spark, folder, "documents")), secret_scan.BASE_KINDS)


def _predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, learned from labels of two of three folds."""
    docs = table(spark, folder, "documents")
    model = quality.train(docs, table(spark, folder, "labels"), ~in_fold(3, 1))
    return _predictions(quality.quality_scores(docs, model), in_fold(3, 1))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of at most 4096 tokens."""
    return packing.pack(table(spark, folder, "documents"), default_tokenizer())


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score, learned from labels of four of five folds."""
    docs = table(spark, folder, "documents")
    model = toxicity.train(docs, table(spark, folder, "labels"), ~in_fold(5, 0))
    return _predictions(toxicity.toxicity_scores(docs, model), in_fold(5, 0))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, exact or slightly edited."""
    return decontaminate.benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's near-duplicate group and whether it is the one to keep."""
    return neardup.near_duplicate_groups(table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids and the text decoded from them, as a count and hashes."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    coded = bpe.with_decoded_text(bpe.with_token_ids(docs, default_tokenizer()), default_tokenizer())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how common the linked ids are."""
    a, b = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_FILE, PIECE_FILE))
    made = alignment.aligned_tokens(table(spark, folder, "documents"), a, b)
    spelled = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    path = run_dir(spark, "aligned")
    made.select(F.monotonically_increasing_id().alias("row"), "*", spelled).drop("groups").write.parquet(path)
    return alignment.with_link_counts(spark.read.parquet(path), "row").drop("row")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    return search.best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
