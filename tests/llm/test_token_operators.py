"""Encoding, token alignment and ranked search against plain versions, on small rows made up for these tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from salesstar.llm import alignment, bpe, search
from salesstar.session import run_dir

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORDS, BYTES, PIECES = (os.path.join(TOKENIZERS, f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"))

# None, empty, blank, control strings, other scripts, very long words and texts, repeats.
ODD = [
    None, "", "   ", "same text", "same text", "<|endoftext|>a <|startoftext|> </s> <unk> <", "É́ ΟΔΟΣ Σς \x00 \U0001f600 ｆｕｌｌ",
    "x" * 3000, "abc" * 400, "it's WE'LL don't", "Ünïcödé ça va? 1234", "a  b\n\n c\t", "word " * 20_000, " leading",
]


def rows(spark, texts):
    """Ids with a null and a repeat, and columns whose names clash with results."""
    ids = [None if i == 1 else 3 if i == 4 else i for i in range(len(texts))]
    return spark.createDataFrame([(i, t, "kept", n) for n, (i, t) in enumerate(zip(ids, texts))], "doc_id long, text string, ids string, others int")


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_ids_and_decoded_texts_equal_the_library(spark, path):
    library = Tokenizer.from_file(path)
    coded = bpe.with_decoded_text(bpe.with_token_ids(rows(spark, ODD), path), path)
    assert coded.columns == ["doc_id", "others", "ids", "decoded"]
    found = {r["others"]: r for r in coded.collect()}
    assert len(found) == len(ODD)
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["ids"] == ids
        assert found[i]["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.with_token_ids(rows(spark, ODD).limit(0), path).count() == 0


def test_scans_and_the_queue_for_long_words_agree():
    known = bpe.encoder(WORDS)
    random.seed(3)
    for _ in range(300):
        word = "".join(random.choices("abcdeinstrh", k=random.randrange(2, 60)))
        parts = [known.vocab[c] for c in word[:-1]] + [known.vocab[word[-1] + "</w>"]]
        assert known._merge_long(parts) == known.merge(word)


def plain_alignment(text, a, b):
    """Token ids with byte ranges of both sides, all overlapping pairs, and the groups."""
    spaced = b" " + text.encode()
    ids_a = a.whole.encode(" " + text, add_special_tokens=False).ids
    ids_b = sentencepiece.SentencePieceProcessor(model_file=PIECES).encode(text)
    ranges = []
    for side, ids in ((a, ids_a), (b, ids_b)):
        at, own = 0, []
        for i in ids:
            own.append((i, at, at + len(side.tokens[i])))
            at += len(side.tokens[i])
        if not text or b"".join(side.tokens[i] for i in ids) != spaced:
            return [], [], [], ""
        ranges.append(own)
    links = [(x[0], y[0]) for x in ranges[0] for y in ranges[1] if x[1] < y[2] and y[1] < x[2]]
    groups, start = [], 0
    for end in sorted({x[2] for x in ranges[0]} & {y[2] for y in ranges[1]}):
        groups.append("|".join(",".join(str(x[0]) for x in side if start < x[2] <= end) for side in ranges))
        start = end
    return ranges[0], ranges[1], links, ";".join(groups)


@pytest.mark.parametrize("broadcast", [2_000_000, 20])
def test_alignment_equals_comparing_all_token_ranges(spark, monkeypatch, broadcast):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast)
    texts = [t if not t or len(t) < 5000 else t[:1500] for t in ODD] + ["Tokenizers disagree about unusual words."] * 3
    sides = alignment.ByteLevelSide(BYTES), alignment.PieceSide(PIECES)
    expected = [plain_alignment(t or "", *sides) for t in texts]
    counts = Counter(link for e in expected for link in e[2])
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    made = alignment.aligned_tokens(rows(spark, texts).drop("doc_id"), BYTES, PIECES, id_col="others")
    path = run_dir(spark, "aligned")
    made.write.parquet(path)
    found = {r["doc_id"]: r for r in alignment.with_link_counts(spark.read.parquet(path), "doc_id").collect()}
    assert len(found) == len(texts)
    for i, (a, b, links, groups) in enumerate(expected):
        r = found[i]
        assert (r["n_a"], r["n_b"], r["n_links"], r["groups"]) == (len(a), len(b), len(links), groups)
        assert r["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert r["n_best"] == sum(counts[x] == highest[x[1]] for x in links)
        assert r["count_sum"] == sum(counts[x] for x in links)


def test_long_runs_of_blanks_are_aligned():
    side = alignment.ByteLevelSide(BYTES)
    text = "a" + " " * 1_200_000 + "b"  # longer than the fast encoder takes
    assert b"".join(side.tokens[side.encode([text])[0]].tolist()) == b" " + text.encode()


def plain_ranking(docs, items, top=10):
    """Scores of all documents, straight from the definition."""
    def split(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    words = [Counter(split(t)) for _, t in docs]
    texts, length = sum(1 for w in words if w), sum(w.total() for w in words)
    df = Counter(t for w in words for t in w)
    out = {}
    for item in {i for i, _ in items}:
        terms = {t for i, text in items if i == item for t in split(text)}
        scores = []
        for row, (doc, _) in enumerate(docs):
            w = words[row]
            size = 10 + (90 * w.total() * texts) // length if length else 0
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * df[t] + 1))) * (10**9 * w[t] // (1000 * w[t] + 8 * size)) for t in terms if w[t])
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        out[item] = [(None if none else doc, -s) for s, none, doc in sorted(scores)[:top]]
    return out


@pytest.mark.parametrize("shard, block", [(1_000_000, 200_000), (300, 40)])
def test_search_equals_scoring_every_document(spark, monkeypatch, shard, block):
    monkeypatch.setattr(search, "SHARD_POSTINGS", shard)
    monkeypatch.setattr(search, "BLOCK_TERMS", block)
    random.seed(5)
    words = [f"w{i}" for i in range(60)] + ["Été", "ΣΑΣ", "it's", "été"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(random.choices(words, weights, k=random.choice([3, 20, 100])))) for i in range(400)]
    docs += [(None, "w1 w2 w50"), (7, "w1 w2 w50"), (7, "w1 w2 w50"), (900, None), (901, " ,. "), (902, "w59 " * 30_000)]
    items = [(i, " ".join(random.choices(words, k=12))) for i in range(15)]
    items += [(3, "w50 W1"), (50, "unheard of"), (51, None), (52, ""), (None, "W2, w50")]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int")
    found = {}
    for r in search.best_documents(table, asked).orderBy("item_id", "rank").collect():
        found.setdefault(r["item_id"], []).append((r["doc_id"], r["score"]))
        assert r["rank"] == len(found[r["item_id"]])
    assert found == {i: hits for i, hits in plain_ranking(docs, items).items() if hits}
    assert search.best_documents(table.limit(0), asked).count() == 0
    assert search.best_documents(table, asked.limit(0)).count() == 0
