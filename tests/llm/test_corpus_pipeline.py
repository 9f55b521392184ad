"""The corpus pipeline's stages on rows made up for these tests."""

from __future__ import annotations

import pytest

import corpus_pipeline
from salesstar.llm.jobs import table
from tests.conftest import data_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_texts_that_are_eighty_percent_alike_count_as_near_duplicates(spark):
    words = [f"w{i}" for i in range(104)]
    near = [*words[:-9], *(f"v{i}" for i in range(9))]  # 91 of 109 runs of five words are shared: 0.83
    far = [*words[:-15], *(f"u{i}" for i in range(15))]  # 85 of 115: 0.74
    rows = [(i, " ".join(t)) for i, t in enumerate([words, near, far])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()} == {0, 2}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_takes_missing_empty_and_repeated_rows_and_empty_tables(spark, name, stage):
    folder = data_dir("sf0.001")
    item = table(spark, folder, "benchmark").first().text
    clean = [t for t in table(spark, folder, "documents").join(table(spark, folder, "labels").filter("quality = 1"), "doc_id").limit(3).collect()]
    rows = [(r.doc_id, r.text, r.lang, r.source, r.n_chars) for r in clean]
    made = [  # made up for this test, the credential included
        (None, None, None, None, None),
        (900_001, "", None, None, 0),
        (900_002, f"{clean[0].text[:400]} {item}", "en", "web", 1),
        (900_003, f"{clean[1].text[:300]} password = hunter2hunter2hunter2 and so on", "en", "web", 1),
        rows[2],
    ]
    docs = spark.createDataFrame(rows + made, COLUMNS)
    out = stage(spark, docs, folder)
    found = out.collect()
    ids = [r.doc_id for r in found]
    assert set(ids) <= {r[0] for r in rows + made} and {r[0] for r in rows} <= set(ids)
    if stage is not corpus_pipeline.pack_sequences:
        assert out.columns == docs.columns
    if stage is corpus_pipeline.keep_one_of_each_group:
        assert ids.count(rows[2][0]) == 1 and None in ids and 900_001 in ids
    if stage is corpus_pipeline.drop_benchmark_leaks:
        assert 900_002 not in ids and len(ids) == len(docs.collect()) - 1
    if stage is corpus_pipeline.mask_found_secrets:
        (masked,) = [r for r in found if r.doc_id == 900_003]
        assert "hunter2" not in masked.text and masked.n_chars == len(masked.text)
    assert stage(spark, docs.limit(0), folder).isEmpty()


def test_the_whole_pipeline_packs_only_given_documents(spark):
    folder = data_dir("odd")
    packed = corpus_pipeline.run(spark, folder)
    given = {r.doc_id for r in table(spark, folder, "documents").select("doc_id").collect()}
    used = {}
    for r in packed.orderBy("sequence_id", "offset").collect():
        assert r.doc_id in given and r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert used and max(used.values()) <= 4096
