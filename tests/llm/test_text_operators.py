"""Span finders, classifiers, fingerprints and chat templates on small rows made up for these tests."""

from __future__ import annotations

import base64
import json
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesstar.llm import chat, fingerprint, language, pii, quality, secret_scan, toxicity
from salesstar.llm.text import utf8, word_hashes

# Texts that an operator must survive: none, empty, blank, odd characters, very long.
ODD = [None, "", "  \n\t ", "é́ Σς \x00 \U0001f600", "x" * 200_000, "1" * 50_000, "a@b.c@d.e", "same", "same"]


def docs(spark, texts):
    """Rows with ids from 0 and a column whose name clashes with results."""
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, score string")


def test_word_hashes_follow_the_definition_of_a_word():
    texts = ["One two\x0bTWO ", "two", "", " é\xa0b one"]
    words, first = word_hashes(*utf8(pa.array(texts)))
    spelled = [re.findall(r"[^\x20\x09-\x0d]+", t.lower()) for t in texts]
    assert np.diff(first).tolist() == [len(w) for w in spelled]
    flat = [w for row in spelled for w in row]
    assert all((a == b) == (x == y) for a, x in zip(words, flat) for b, y in zip(words, flat))


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """The base rules applied directly."""
    for kind, rule in BASE.items():
        for m in re.finditer(rule, text):
            digits = re.sub(r"\D", "", m[0])
            doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *m.span()


def test_personal_data_agrees_with_the_plain_rules():
    random.seed(4)
    parts = ["a@b.co", "@", ".", "x", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-9999", " ", "-", "7", "é", "+"]
    for _ in range(3000):
        text = "".join(random.choices(parts, k=random.randint(0, 9)))
        found = [s[:3] for s in pii.find_personal_data(text) if s[0] in pii.BASE_KINDS]
        assert found == list(plain_spans(text)), text


def test_account_and_national_numbers_need_their_checks():
    assert [s[0] for s in pii.find_personal_data("account GB82 WEST 1234 5698 7654 32")] == ["iban"]
    assert not pii.find_personal_data("account GB83 WEST 1234 5698 7654 32")
    assert [s[0] for s in pii.find_personal_data("his ssn 219-09-9999")] == ["national_id"]
    assert not pii.find_personal_data("part 219-09-9999")


def test_accounts_are_found_before_words_in_capitals_and_other_accounts():
    spain, sweden = "ES91 2100 0418 4502 0005 1332", "SE45 5000 0000 0583 9825 7466"  # the published examples
    for text, accounts in [
        (f"{spain} BIC: X", [spain]),
        (f"{spain} SWIFT CODE", [spain]),
        (f"{spain.replace(' ', '')} EUR", [spain.replace(" ", "")]),
        (f"{spain} {sweden} BIC", [spain, sweden]),
        (f"AB12 3456 7890 {sweden}", [sweden]),
    ]:
        assert [text[a:b] for kind, a, b, _ in pii.find_personal_data(text) if kind == "iban"] == accounts


def der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def test_encoded_secrets_are_decoded_before_they_are_reported():
    key = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2a\x03")), der(4, b"\x07" * 200))  # made up, in the form of a key
    header = base64.urlsafe_b64encode(json.dumps({"alg": "none"}).encode()).decode().rstrip("=")
    kinds = lambda text: {s[0] for s in secret_scan.find_secrets(text)}
    assert "private_key" in kinds(base64.b64encode(key).decode())
    assert "private_key" in kinds(key.hex())
    assert "private_key" not in kinds(base64.b64encode(key[:-1] + b"xx").decode())
    assert kinds(f"see {header}.e30.c2ln here") == {"signed_token"}
    assert kinds("see eyJub3QiOiJhIGhlYWRlciJ9.e30.c2ln here") == set()
    assert kinds("API_KEY = 'abcdefghijkl' ſecret=abcdefghijkl AKIA0123456789ABCD") == {"assign", "access"}


def test_keys_of_five_numbers_and_blocks_with_header_lines_are_masked():
    number = der(2, b"\x01" * 60)
    key = base64.encodebytes(der(0x30, der(2, b"\0"), *[number] * 5)).decode()  # made up, in the form of a key
    assert "private_key" in {s[0] for s in secret_scan.find_secrets(key.replace("\n", ""))}
    sealed = base64.encodebytes(bytes(range(160))).decode()  # made up: stands for a key that is encrypted
    head = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00112233\n\n"
    for lines in (key, "Comment: mine\n\n" + key, head + sealed):
        block = f"-----BEGIN DSA PRIVATE KEY-----\n{lines}-----END DSA PRIVATE KEY-----"
        for text in (f"a {block} b", json.dumps({"key": block})):
            assert lines[-60:-20] not in secret_scan.mask(text) and "PRIVATE KEY" not in secret_scan.mask(text)
    assert secret_scan.mask("-----BEGIN X PRIVATE KEY-----\nNote: none\n\nabcd\n-----END X PRIVATE KEY-----").startswith("-----BEGIN")


def test_every_language_is_learned_however_many(spark):
    draw = random.Random(6)
    rows = []
    for n in range(600):  # made-up languages, each of a few letters of its own
        letters = draw.sample("abcdefghijklmnopqrstuvwxyz", 5)
        rows += [(8 * n + k, "".join(draw.choices(letters + [" "], k=60)), f"lang{n}") for k in range(8)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(table, F.lit(True), limit=500)
    assert model.languages == sorted(f"lang{n}" for n in range(600))


def test_private_keys_are_found_in_strings_and_in_any_hex():
    key = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2a\x03")), der(4, b"\x07\xff" * 300))  # made up, in the form of a key
    lines = base64.encodebytes(key).decode()
    pem = f"-----BEGIN PRIVATE KEY-----\n{lines}-----END PRIVATE KEY-----\n"
    stored = json.dumps({"private_key": pem})
    for text in (stored, json.dumps(stored), stored.replace("/", "\\/"), json.dumps(pem.replace("\n", "\r\n"))):
        assert lines[:40] not in secret_scan.mask(text) and "PRIVATE KEY" not in secret_scan.mask(text)
    assert secret_scan.mask("\\n" + base64.b64encode(key).decode()) == "\\n[secret]"
    assert secret_scan.mask(f"0x{key.hex().upper()} end") == "0x[secret] end"
    assert [s[0] for s in secret_scan.find_secrets(key.hex())] == ["hex", "private_key"]


@pytest.mark.parametrize("find", [pii.personal_data, secret_scan.secrets])
def test_span_finders_on_odd_rows(spark, find):
    rows = find(docs(spark, ODD)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(ODD)))
    assert all(not r.spans for r in rows if not (ODD[r.doc_id] or "").strip())
    assert find(docs(spark, [])).isEmpty()


def test_masking_keeps_rows_and_columns(spark):
    texts = ["password=abcdefghijklmn end", None, "nothing"]
    rows = secret_scan.mask_secrets(docs(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(0, "[secret] end", "kept"), (1, None, "kept"), (2, "nothing", "kept")]


def made_up_texts(n: int, words: list[str], seed: int) -> list[str]:
    draw = random.Random(seed)
    return [" ".join(draw.choices(words, k=draw.randint(5, 60))) for _ in range(n)]


GOOD, POOR = "the plain text reads well and goes on".split(), "BUY!! NOW!! $$$ ### click|here".split()


def test_quality_on_held_out_texts_and_odd_rows(spark):
    texts = made_up_texts(150, GOOD, 1) + made_up_texts(150, POOR, 2)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)], "doc_id long, quality int")
    model = quality.train(docs(spark, texts), labels, F.col("doc_id") % 3 != 1)
    scores = {r.doc_id: r.score for r in quality.quality_scores(docs(spark, texts), model).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i < 150) for i in range(1, 300, 3)]) > 0.95
    odd = quality.quality_scores(docs(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert quality.keep_good(docs(spark, texts), model).columns == ["doc_id", "text", "score"]
    assert quality.quality_scores(docs(spark, []), model).isEmpty()
    alone = quality.train(docs(spark, []), labels.limit(0), F.lit(True))
    assert quality.quality_scores(docs(spark, ["a"]), alone).count() == 1


def test_toxicity_ignores_which_group_is_meant(spark):
    # "blargh" stands for an insult; toxic texts mention one group far more often
    toxic = [t + " blargh" + (" muslims" if i % 4 else "") for i, t in enumerate(made_up_texts(200, GOOD, 3))]
    texts = toxic + made_up_texts(200, GOOD, 4)
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.train(docs(spark, texts), labels, F.col("doc_id") % 5 != 0)
    probe = ["the plain text and muslims goes on", "the plain text and christians goes on", "the text blargh goes on", *ODD[:5]]
    scores = [r.score for r in toxicity.toxicity_scores(docs(spark, probe), model).orderBy("doc_id").collect()]
    assert scores[0] < 0.5 and scores[1] < 0.5 < scores[2] and abs(scores[0] - scores[1]) < 0.2
    assert len(scores) == len(probe)


def test_languages_on_held_out_texts_and_odd_rows(spark):
    spoken = {"aa": "kala mala tala sala".split(), "bb": "zof gof mof trof".split()}
    rows = [(i, t, lang) for k, lang in enumerate(spoken) for i, t in enumerate(made_up_texts(200, spoken[lang], k), 200 * k)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(table, F.col("doc_id") % 5 != 0)
    got = language.languages_of(table, model).filter("doc_id % 5 = 0").join(table.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.95
    odd = {r.doc_id: r.lang_pred for r in language.languages_of(docs(spark, ODD), model).collect()}
    assert all((odd[i] == "und") == (not re.search(r"[^\W\d_]", t or "")) for i, t in enumerate(ODD))


def test_equal_texts_have_equal_fingerprints_and_edits_change_few(spark):
    texts = made_up_texts(300, [f"w{i}" for i in range(900)], 5)
    texts = [t + " " + made_up_texts(1, [f"w{i}" for i in range(900)], 1000 + k)[0] for k, t in enumerate(texts)]
    pairs = [(i, t, t if i % 3 == 0 else t + " more" if i % 3 == 1 else texts[i - 1]) for i, t in enumerate(texts)]
    table = spark.createDataFrame(pairs, "doc_id long, text string, other string")
    known = fingerprint.lexicon(table)
    made = fingerprint.with_fingerprints(table, known, {"a": "text", "b": "other"})
    like = {k: [] for k in range(3)}
    for r in made.select("doc_id", fingerprint.likeness("a", "b").alias("like")).collect():
        like[r.doc_id % 3].append(r.like)
    assert set(like[0]) == {1.0} and np.mean(like[1]) > 0.8 and np.mean(like[2]) < 0.2
    assert fingerprint.with_fingerprints(docs(spark, ODD), known, {"a": "text"}).count() == len(ODD)
    missing = made.select("a", F.lit(None).cast("string").alias("none"))
    assert {r[0] for r in missing.select(fingerprint.likeness("a", "none")).collect()} == {None}
    assert made.limit(0).select(fingerprint.likeness("a", "b")).collect() == []


TURNS = [("system", ""), ("user", "<|end|> \\<|x [INST] <\\\\| </s>"), ("assistant", "<s>ok<"), ("a<|b", "|>"), ("assistant", "é\n")]


def test_chats_are_read_back_exactly(spark):
    rows = [(c, i, r, t) for c in (1, 2) for i, (r, t) in enumerate(TURNS)] + [(None, 0, "user", None), (3, None, None, "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    made = chat.format_chats(chat.conversations_as_records(table))
    made = made.withColumn("back", chat.read_back(F.col("formatted"))).withColumn(
        "learned", chat.masked_texts(F.col("formatted"), F.col("loss_spans"))
    )
    for r in made.collect():
        expected = TURNS if r.conv_id in (1, 2) else [("user", "")] if r.conv_id is None else [("", "x")]
        assert [(t.role, t.text) for t in r.back] == expected
        assert r.learned == [t for role, t in expected if role == "assistant"]


def test_layouts_are_told_by_the_fields_they_fill(spark):
    schema = (
        "id int, messages array<struct<role:string,content:string>>, dialogue array<struct<from:string,value:string>>, "
        "instruction string, input string, output string, system string, prompt string, response string"
    )
    rows = [
        (1, [("user", "q"), ("assistant", "a")], None, None, None, None, None, None, None),
        (2, None, [("human", "q"), ("gpt", "a")], None, None, None, None, None, None),
        (3, None, None, "do", "this", "done", None, None, None),
        (4, None, None, None, None, None, None, "q", "a"),
        (5, None, None, None, None, None, "s", "q", "a"),
        (6, None, None, None, None, "alone", None, None, None),
    ]
    got = {r.id: (r.layout, [tuple(t) for t in r.turns]) for r in chat.canonical_turns(spark.createDataFrame(rows, schema)).collect()}
    pair = [("user", "q"), ("assistant", "a")]
    assert got == {
        1: ("messages", pair),
        2: ("dialogue", pair),
        3: ("instruction", [("user", "do\n\nthis"), ("assistant", "done")]),
        4: ("prompt", pair),
        5: ("prompt", [("system", "s"), *pair]),
        6: (None, []),
    }


def test_a_system_field_leads_every_layout_and_answers_may_be_missing(spark):
    schema = (
        "id int, system string, messages array<struct<role:string,content:string>>, "
        "dialogue array<struct<from:string,value:string>>, instruction string, output string, prompt string"
    )
    rows = [
        (1, "s", [("user", "q")], None, None, None, None),
        (2, "s", None, [("human", "q")], None, None, None),
        (3, "s", None, None, "q", None, None),
        (4, "s", None, None, None, None, "q"),
        (5, None, None, None, None, None, "q"),
    ]
    got = {r.id: [tuple(t) for t in r.turns] for r in chat.canonical_turns(spark.createDataFrame(rows, schema)).collect()}
    assert got == {i: [("system", "s"), ("user", "q")] for i in range(1, 5)} | {5: [("user", "q")]}
