"""Spelling variants against a comparison of every word with every other; all texts are made up for the test."""

import random
import re
from collections import Counter

import numpy as np

from ledgerline.llm.spelling import pair_entries, spelling_variants, trie_nodes

SCHEMA = "text string, word string, n long, id long"  # all but the first clash with inner names
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def expected(texts, least_length, least_count, ratio):
    counts = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    near = {w: [u for u in counts if one_edit(w, u)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda u: (-counts[u], u), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        yield w, counts[w], len(near[w]), form[w], counts.get(form[w]), root


def test_variants_match_brute_force(spark):
    rng = random.Random(4)
    words = ["aaaa", "aaab", "abab", "Ébène", "éb×ne", "abcabc", "aabbaabb", "zz"]
    texts = [None, "", " \n1234 _ ", "一aaaa一aaaa Āaaaa", "q" * 40_000, "q" * 39_999 + " " + "q" * 40_000]
    for _ in range(120):
        made = [rng.choice(words) for _ in range(rng.randint(1, 40))]
        for i in range(0, len(made), 5):
            cut = rng.randrange(len(made[i]))
            made[i] = made[i][:cut] + rng.choice(["", "a", "b", "É"]) + made[i][cut + rng.randint(0, 1) :]
        texts.append(rng.choice([" ", "-", "7"]).join(made))
    texts += ["chained chained"] + ["chaineds " * 4] + ["xchaineds " * 8]  # one form leads to another
    rows = [(t, "w", 1, 2) for t in texts]
    for settings in [(4, 1, 2), (3, 2, 3), (7, 2, 10)]:
        keep = dict(zip(("least_length", "least_count", "ratio"), settings))
        found = spelling_variants(spark.createDataFrame(rows, SCHEMA), **keep).collect()
        assert sorted((r.word, r.n, r.n_near, r.form or "", r.form_n, r.root) for r in found) == sorted(
            (w, n, near, form or "", form_n, root) for w, n, near, form, form_n, root in expected(texts, *settings)
        )


def test_texts_without_words_give_an_empty_result(spark):
    for rows in ([], [(None, None, None, None), ("12 ab", None, None, None)]):
        assert spelling_variants(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_equal_beginnings_end_at_equal_nodes():
    words = ["abc", "abd", "ab", "b"]
    lengths = np.array([len(w) for w in words])
    nodes = trie_nodes(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), lengths).tolist()
    paths = [nodes[a : a + n + 1] for a, n in zip(np.cumsum(lengths + 1) - lengths - 1, lengths)]
    assert paths[0][:3] == paths[1][:3] == paths[2]
    assert len({n for p in paths for n in p}) == 6  # root, a, ab, abc, abd, b


def test_a_word_has_a_pair_for_each_place():
    before, after, entry = pair_entries(np.array([5]), ["aab"])
    assert len(before) == len(after) == 7
    assert sorted(entry.tolist()) == [20, 20, 20, 20, 21, 22, 22]  # the first a does not end its run
