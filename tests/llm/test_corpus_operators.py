"""Near duplicates, benchmark leaks and packing against brute force, on rows made up for these tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesstar.llm import decontaminate, neardup, packing
from salesstar.llm.jobs import default_tokenizer

WORDS = [f"{a}{b}" for a in "bcdfgklmnprst" for b in ("an", "el", "ior", "us", "ote")]


def text(draw: random.Random, n: int) -> str:
    return " ".join(draw.choices(WORDS, k=n))


def edited(draw: random.Random, words: str, n: int) -> str:
    words = words.split()
    for _ in range(n):
        words[draw.randrange(len(words))] = "changed"
    return " ".join(words)


def word_sets(texts):
    out = {}
    for i, t in texts:
        w = (t or "").lower().split()
        out[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    return out


def test_near_duplicate_groups_equal_brute_force(spark):
    draw = random.Random(8)
    rows = []
    for _ in range(25):
        base = text(draw, draw.choice([3, 40, 150, 400]))
        rows += [base] * draw.randint(1, 3) + [edited(draw, base, draw.randint(1, 5)) for _ in range(draw.randint(0, 12))]
    rows += [None, "", " ", "one two", "ONE two", "x" * 100_000]
    rows = list(enumerate(rows, 10))
    table = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, kept int")
    sets, leader = word_sets(rows), {i: i for i, _ in rows}

    def find(i):
        while leader[i] != i:
            i = leader[i]
        return i

    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]):
            a, b = sorted((find(a), find(b)))
            leader[b] = a
    got = neardup.near_duplicate_groups(table).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), find(i), find(i) == i) for i in sets
    }


def test_a_large_group_of_near_copies_keeps_its_links_without_listing_its_pairs(spark, monkeypatch):
    monkeypatch.setattr(neardup, "GROUP_SHINGLES", 200_000)  # several chunks in the cluster
    draw = random.Random(9)
    base = text(draw, 200).split()
    rows = []
    for i in range(3000):  # most pairs differ in a few changes more than the limit allows
        words = list(base)
        for at in draw.sample(range(0, 200, 5), 4):
            words[at] = f"new{draw.randrange(5)}"
        rows.append((i, " ".join(words)))
    sets = word_sets(rows)
    number = {s: n for n, s in enumerate(sorted(set().union(*sets.values())))}
    held = np.zeros((len(rows), len(number)), np.float32)
    for i, own in sets.items():
        held[i, [number[s] for s in own]] = 1
    both, size = held @ held.T, held.sum(1)
    linked = 100 * both >= 85 * (size[:, None] + size[None, :] - both)
    label = np.arange(len(rows))
    while True:
        lower = np.where(linked, label[None, :], len(rows)).min(1)
        if (lower == label).all():
            break
        label = lower
    assert 10 < len(set(label.tolist())) < 2900
    got = neardup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(label.tolist()))


def test_one_document_of_each_group_stays_even_if_ids_repeat(spark):
    same = text(random.Random(1), 30)
    table = spark.createDataFrame([(1, same), (1, same), (2, same), (None, same), (3, None)], "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in neardup.without_near_duplicates(table).collect()) == ["1", "3", "None"]
    assert neardup.without_near_duplicates(table.limit(0)).isEmpty()


def test_best_match_equals_the_edit_distance_table():
    draw = random.Random(2)
    for _ in range(300):
        item, stretch = ("".join(draw.choices("abc", k=draw.randint(low, 14))) for low in (1, 0))
        row = [0] * (len(stretch) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, d in enumerate(stretch, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
            row = new
        assert decontaminate.best_match(item, stretch)[0] == min(row)


def test_leaks_are_found_exact_or_edited_and_clean_texts_stay(spark):
    draw = random.Random(3)
    items = [(i, text(draw, draw.randint(14, 60))) for i in range(40)]
    rows, planted = [], set()
    for i, item in items:
        for edits in (0, 1):
            planted.add((len(rows), i))
            rows.append(f"{text(draw, 50)} {edited(draw, item.upper(), edits)}\n{text(draw, draw.choice([0, 70]))}")
    rows += [text(draw, 200) for _ in range(60)] + [None, "", "y" * 100_000]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(rows)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*items, (90, None), (91, "too short"), (0, items[0][1])], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(table, benchmark).collect()}
    assert found <= planted and len(found) >= 0.97 * len(planted)
    assert {(i, k) for i, k in planted if i % 2 == 0} <= found
    clean = decontaminate.without_leaks(table, benchmark)
    assert clean.columns == table.columns and clean.count() == len(rows) - len({i for i, _ in found})
    assert decontaminate.benchmark_leaks(table, benchmark.limit(0)).isEmpty()


@pytest.mark.parametrize("rate", [0.05, 0.1, 0.15, 0.2])
def test_items_are_found_at_every_edit_rate_up_to_the_limit(rate):
    draw = random.Random(11)
    items = [(i, text(draw, draw.randint(14, 50))) for i in range(200)]
    texts = []
    for _, item in items:
        letters = list(item)
        for at in sorted(draw.sample(range(len(item)), int(rate * len(item))), reverse=True):
            letters[at : at + 1] = draw.choice(["", "z", letters[at] + "z"])  # delete, replace or insert
        texts.append(f"{text(draw, 40)} {''.join(letters)} {text(draw, 40)}")
    found = {(t, i) for t, i, _ in decontaminate.ItemIndex(items, 0.2).find(texts)}
    assert len(found & {(i, i) for i, _ in items}) >= 0.97 * len(items)


def test_many_stretches_at_once_are_never_judged_too_far():
    draw = random.Random(12)
    items = ["".join(draw.choices("abcd", k=n)) for n in (5, 63, 64, 65, 130, 200)]
    stretches = ["".join(draw.choices("abcd", k=90)) + draw.choice(items)[:110].ljust(110, "a") for _ in range(60)]
    codes = np.frombuffer("".join(stretches).encode("utf-32-le"), np.uint32)
    which = np.arange(60) % len(items)
    got = decontaminate.fewest_edits(items, which, codes, np.arange(60) * 200, 200)
    assert got.tolist() == [decontaminate.best_match(items[i], s)[0] for i, s in zip(which, stretches)]


def test_short_items_and_other_scripts_are_found():
    items = {
        1: "Who is Ada?",
        2: "水的沸点是多少摄氏度在海平面上",
        3: "Какая столица самой большой страны мира сегодня",
        4: "水是什么",
        5: "one",
    }
    texts = ["Q: who  is\nADA? A", "问题水的沸点是多少摄氏度在海平面下吗", items[3].upper(), "请问水是什么呢", "someone phoned", "who is Adam", None]
    found = {(t, i) for t, i, _ in decontaminate.ItemIndex(list(items.items()), 0.2).find(texts)}
    assert found == {(0, 1), (1, 2), (2, 3), (3, 4)}


@pytest.mark.parametrize("counts", [{1500: 5, 1400: 3, 2000: 4}, dict.fromkeys(range(100, 4000, 13), 3), {4096: 2, 1: 9}, {}])
def test_plans_hold_every_piece_and_stay_near_the_bound(counts):
    plan, placed = packing.plan_fillings(dict(counts)), defaultdict(int)
    for filling in plan:
        assert filling.waste(packing.CAPACITY) >= 0
        for length, n in filling.parts:
            placed[length] += n * filling.times
    assert dict(placed) == counts
    bound = -(-sum(length * n for length, n in counts.items()) // packing.CAPACITY)
    assert sum(f.times for f in plan) <= 1.1 * bound + 1


@pytest.mark.parametrize("copies", [1, 7, 5000])
def test_plans_go_back_on_fillings_that_fit_best_but_cost_a_sequence(copies):
    counts = {n: k * copies for n, k in {2045: 1, 1636: 1, 818: 1, 409: 1, 1227: 6}.items()}
    plan, placed = packing.plan_fillings(dict(counts)), defaultdict(int)
    for filling in plan:
        assert filling.times > 0 and filling.waste(packing.CAPACITY) >= 0
        for length, n in filling.parts:
            placed[length] += n * filling.times
    assert dict(placed) == counts and sum(f.times for f in plan) <= 3 * copies


def test_packed_pieces_are_gapless_and_hold_the_tokenizers_ids(spark):
    draw = random.Random(6)
    texts = [text(draw, n) for n in (1, 5, 300, 900, 900, 9000)] + [None, "", "İ ΣΑΣ <|endoftext|>x don't 12é\x85z"]
    table = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    tokenizer = Tokenizer.from_file(default_tokenizer())
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    sequences, pieces = defaultdict(list), defaultdict(int)
    for r in packing.pack(table, os.path.join(default_tokenizer())).collect():
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert r.start == 4096 * r.piece and r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id] += len(part)
    assert pieces == {i: len(x) for i, x in ids.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    assert packing.pack(table.limit(0), default_tokenizer()).isEmpty()
