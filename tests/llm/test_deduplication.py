"""Deduplication against brute force on small made-up texts: repeats, ties, nulls, empty texts and equal ids."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import repeats
from ledgerline.llm.components import connected_components
from ledgerline.llm.ngram_join import likely_among, may_have_link, near_duplicate_groups, outlines
from ledgerline.llm.passage_dedup import remove_repeated_passages
from ledgerline.llm.substring_dedup import remove_repeated_substrings
from ledgerline.llm.suffix_arrays import suffix_array

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, key string, body string, doc long"  # the last three clash with inner names


def made_up_rows():
    rng = random.Random(3)
    words = [rng.choice("abcdefg") * rng.randint(1, 3) + rng.choice(["", "é", "　x", "-"]) for _ in range(90)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = text(60), text(20)
    texts = [base, base, base.upper(), f"{text(9)} {passage}\n{text(30)}", f"{passage}  {text(5)}", passage[:-1], None, "", " \n"]
    texts += [" ".join(base.split(" ")[k:]) for k in (1, 4, 12)] + ["a " * 400, "a " * 300, "one two", "One  TWO", "é" * 90]
    texts += [text(rng.randint(1, 80)) for _ in range(15)]
    rng.shuffle(texts)
    rows = [(i * 3, t, "k", "b", 1) for i, t in enumerate(texts)]
    return [*rows, rows[4], (6, passage, None, None, None), (None, passage, "", "", 0), (None, base, "", "", 0)]


def expected_cut(rows, units, width):
    """Per row: units removed and units left, by comparing every window with every smaller id."""
    order = [float("inf") if r[0] is None else r[0] for r in rows]
    windows = [{tuple(u[i : i + width]) for i in range(len(u) - width + 1)} for u in units]
    for row, u, own in zip(rows, units, order):
        earlier = set().union(*(w for w, o in zip(windows, order) if o < own))
        gone = [False] * len(u)
        for i in range(len(u) - width + 1):
            if tuple(u[i : i + width]) in earlier:
                gone[i : i + width] = [True] * width
        yield row[0], sum(gone), [x for x, g in zip(u, gone) if not g]


def in_order(rows):
    return sorted(rows, key=repr)


def test_passages_match_brute_force(spark):
    rows = made_up_rows()
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = expected_cut(rows, [WORD.findall(r[1] or "") for r in rows], 13)
    assert in_order((r.doc_id, r.n_removed, WORD.findall(r.kept_text)) for r in found) == in_order(expected)


def test_substrings_match_brute_force(spark):
    rows = made_up_rows()
    found = remove_repeated_substrings(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = expected_cut(rows, [(r[1] or "").encode() for r in rows], 50)
    assert in_order((r.doc_id, r.n_removed, list(r.kept)) for r in found) == in_order(expected)


def test_near_duplicates_match_brute_force(spark):
    rows = [r for r in made_up_rows() if r[0] != 6]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for doc, text, *_ in rows:
        words = WORD.findall((text or "").translate(lower))
        whole = {tuple(words)} if words else set()
        sets[doc] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or whole
    known = sorted(d for d in sets if d is not None)
    group = {d: d for d in known}
    for _ in known:
        for a in known:
            for b in known:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.component_id == group.get(r.doc_id)
        assert r.doc_id is None or r.n_shingles == len(sets[r.doc_id])


def test_copies_link_through_every_text_of_an_id(spark):
    one, two = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "xy")
    rows = [(1, one), (2, one.upper()), (2, two), (3, f"{two} end"), (4, ""), (5, None), (6, one), (6, "")]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (2, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 1), (6, 1)]


def test_outlines_rule_out_distant_sets_and_no_links():
    rng = np.random.default_rng(3)
    groups = []
    for size in (1, 4, 30, 60, 64, 65, 130, 520, 1000):
        one, other = rng.integers(0, 1 << 63, (2, size), dtype=np.uint64)
        just_linked = [one[: -(-size * 4 // 5)], one]
        half_shared = [other, np.concatenate([other[: size // 2], one[size // 2 :]])]
        groups += [(just_linked, True), (half_shared, size < 30), ([one], False)]
    sets = [s for group, _ in groups for s in group]
    blocks = np.repeat(np.arange(len(groups)), [len(group) for group, _ in groups])
    sizes = np.array([len(s) for s in sets])
    found = may_have_link(blocks, sizes, outlines(np.concatenate(sets), sizes).to_pylist())
    for block, near in zip(blocks, found):
        # small sets that are not linked may pass
        assert near == groups[block][1] or len(groups[block][0][0]) < 30 and block % 3 == 1


def test_only_texts_with_a_possible_partner_move(spark):
    rows = spark.range(20_000).selectExpr("id - 10000 AS doc", "CAST(id AS string) AS body")
    left = likely_among(rows, rows.where("doc % 50 = 0"), 18)
    assert left.columns == ["doc", "body"]
    docs = {r["doc"] for r in left.collect()}
    assert docs >= set(range(-10_000, 10_000, 50))
    assert len(docs) < 800
    assert likely_among(rows, rows.where("doc > 10000"), 18).count() == 0


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_substrings, near_duplicate_groups])
def test_no_rows_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 7), (3, 9)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 100 for i in range(100, 161)}, 3: 3, 9: 3}


def test_suffix_arrays_match_sorting():
    rng = random.Random(5)
    for _ in range(200):
        s = [rng.randint(1, rng.choice([1, 2, 3, 90])) for _ in range(rng.randint(0, 50))] + [0]
        assert suffix_array(np.array(s)).tolist() == sorted(range(len(s)), key=lambda i: s[i:])


def test_rows_about_anchors_compress():
    hashes = np.random.default_rng(3).integers(0, 1 << 64, 50_000, dtype=np.uint64)
    batch = repeats.anchor_rows(hashes, np.arange(len(hashes)))
    # laid out as in a shuffle: eight bytes a column
    rows = np.stack([np.zeros(len(hashes), np.int64), *(batch.column(k).to_numpy() for k in (0, 1))], axis=1)
    assert len(np.unique(rows[:, 1])) == len(hashes)
    assert len(pa.compress(rows.tobytes(), codec="lz4_raw", asbytes=True)) < 10 * len(hashes)
