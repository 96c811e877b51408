"""Sketch deduplication against a comparison of every document with every other; all texts are made up for the test."""

import random
import re

import pytest

from ledgerline.llm import sketch_dedup
from ledgerline.llm.sketch_dedup import least_share, sketch_duplicate_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, n long, digest string, doc long"  # the last three clash with inner names


def made_up_texts():
    rng = random.Random(8)
    text = lambda n: [f"w{rng.randint(1, 4000)}" for _ in range(n)]
    passage = text(12)
    texts = [None, "", " \n\t", "one", "ONE", "one two three", "one two", "Öne", "öne", "a " * 50_000, "a " * 9]
    for length in (6, 30, 120, 400):
        base = text(length)
        texts += [" ".join(base), " ".join(base).upper(), "\n".join(base)]
        for _ in range(12):  # some near enough to the base, some only to each other, some to none
            near = list(base)
            for _ in range(rng.randint(1, max(1, length // 12))):
                near[rng.randrange(length)] = "x"
            texts.append(" ".join(near))
    texts += [" ".join(text(15) + passage + text(15)) for _ in range(25)]
    rng.shuffle(texts)
    rows = [(3 * i, t, 1, "d", 2) for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[6], (None, "one", None, None, None), (None, texts[-1], 1, "", 0)]


def expected_groups(rows):
    sets = {}
    for doc, text, *_ in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets[doc] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    known = sorted(d for d in sets if d is not None)
    group = {d: d for d in known}
    for a in known:
        for b in known:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                old, new = sorted((group[a], group[b]))[::-1]
                group = {d: new if g == old else g for d, g in group.items()}
    return sets, group


@pytest.mark.parametrize("most_docs", [3000, 4])
def test_groups_match_brute_force(spark, monkeypatch, most_docs):
    monkeypatch.setattr(sketch_dedup, "MOST_DOCS", most_docs)
    monkeypatch.setattr(sketch_dedup, "LEADERS", 1 if most_docs == 4 else 32)
    rows = made_up_texts()
    sets, group = expected_groups(rows)
    found = sketch_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.n_shingles == len(sets[r.doc_id]) or r.doc_id is None
        assert r.component_id == group.get(r.doc_id)
        assert r.kept == (None if r.doc_id is None else r.doc_id == r.component_id)


def test_no_rows_give_no_rows(spark):
    assert sketch_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_least_share_leaves_the_stated_chance():
    assert least_share(48, 80, 1e-10) < least_share(48, 80, 1e-3) < 0.8
