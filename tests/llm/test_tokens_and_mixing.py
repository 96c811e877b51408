"""Tokenizing, packing, counting, mixing, fingerprints, quality and language on small made-up texts."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import fingerprints, language_id
from ledgerline.llm.mixing import fit_lengths, mix_to_budget
from ledgerline.llm.packing import best_fit, empty_by_swaps, pack_sequences, tokenized_pieces
from ledgerline.llm.quality_outliers import quality_verdicts, text_counts
from ledgerline.llm.token_cache import token_counts
from ledgerline.llm.token_files import EliasFano, read_documents, read_token_files, write_token_files
from ledgerline.llm.word_tokens import WordTokens
from ledgerline.llm.words import word_array

ODD = ["", " ", "a ", "a  b", "\na\n", "x\xa0 y", "x\x1c y", "<|endoftext|> a</s>", "▁a b", "Σας é́ 'll", "w" * 9000, "日本 語"]
DOCS = [(i, t, "en", "s", 0) for i, t in enumerate([*ODD, None, "some words " * 3000, "end."])] + [(3, "a  b", None, None, 9)]
SCHEMA = "doc_id long, text string, lang string, source string, length long"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_word_by_word_equals_whole_texts(name):
    tokens = WordTokens(tokenizer(name))
    texts = [*ODD, "Größe, naïve... THE caf\u00e9! end's x<|endoftext|> it'LL (so) a1b, I. \u00cdO"]
    for _ in range(2):  # the second time from memory
        ids, counts = tokens.encode(texts)
        whole = [tokens._encode([text])[0] for text in texts]
        assert counts.tolist() == [len(x) for x in whole] and ids.tolist() == [i for x in whole for i in x]


def test_packed_pieces_restore_the_documents(spark):
    docs = spark.createDataFrame(DOCS, SCHEMA)
    pieces = tokenized_pieces(docs, tokenizer("byte_bpe_50k.json"), 64, 0).checkpoint()
    rows = pack_sequences(pieces, 64).collect()
    tokens = WordTokens(tokenizer("byte_bpe_50k.json"))
    for doc, text, *_ in DOCS[:-1]:
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: (r.piece, r.sequence_id))
        ids = [i for r in own[:: 2 if doc == 3 else 1] for i in r.ids]
        assert ids == [*tokens.encode([text or ""])[0].tolist(), 0]
        assert all(r.length == len(r.ids) <= 64 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    filled = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64


def test_swaps_empty_a_bin():
    lengths = np.array([6, 4, 5, 5, 3, 3, 2, 2])
    bins = [[0, 4], [1, 2], [3, 5], [6, 7]]  # 9, 9, 8 and 4 of 10: three bins are enough
    better = empty_by_swaps(bins, lengths, 10)
    assert len(better) == 3 and sorted(i for b in better for i in b) == list(range(8))
    assert all(lengths[b].sum() <= 10 for b in [*better, *best_fit(lengths, 10)])


def test_token_cache_encodes_only_what_is_new(spark, tmp_path):
    docs, cache = spark.createDataFrame(DOCS, SCHEMA), str(tmp_path / "cache")
    path = tokenizer("piece_bpe_32k.model")
    first = sorted(map(tuple, token_counts(docs.where("doc_id < 9"), path, cache).collect()))
    stored = spark.read.parquet(cache).count()
    every = sorted(map(tuple, token_counts(docs, path, cache).collect()))
    tokens = WordTokens(path)
    assert every == sorted((d, len((t or "").encode()), len(tokens._encode([t or ""])[0])) for d, t, *_ in DOCS)
    assert first == [r for r in every if r[0] < 9]
    assert stored == 9 and spark.read.parquet(cache).count() == len({t or "" for _, t, *_ in DOCS})


def test_token_files_read_back_what_was_written(spark, tmp_path):
    docs, path = spark.createDataFrame([*DOCS, (None, "no id", "", "", 0)], SCHEMA), str(tmp_path / "files")
    write_token_files(docs, tokenizer("word_bpe_49k.json"), 1, path)
    tokens, at = WordTokens(tokenizer("word_bpe_49k.json")), 0
    expected = []
    for doc, text, *_ in [(None, "no id"), *sorted(DOCS, key=lambda r: r[0])]:
        ids = np.append(tokens.encode([text or ""])[0], 1).astype("<u4")
        expected.append((doc, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert sorted(map(tuple, read_token_files(spark, path).collect()), key=lambda r: r[1]) == expected
    wanted = [doc for doc, *_ in DOCS[:3]]
    for r in read_documents(spark, path, wanted).collect():
        assert (len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes())) in [e[2:] for e in expected if e[0] == r.doc_id]


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 0], [1, 2, 3], list(range(0, 90_000, 7)), [1, 1 << 40]])
def test_elias_fano_selects_every_value(values):
    packed = EliasFano.encode(np.array(values, np.int64))
    assert packed.values().tolist() == values
    assert [packed.select(i) for i in range(len(values))] == values
    if len(values) > 100:
        assert len(packed.low) + len(packed.high) < len(values)  # under eight bits a value


def test_knapsack_reaches_the_budget():
    lengths, counts = np.array([3, 5, 8, 100]), np.array([10, 10, 10, 3])
    for budget in range(0, 461, 7):
        taken = fit_lengths(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all() and 0 <= budget - taken @ lengths <= 2


@pytest.mark.parametrize("longest", [0, 5, 60])
def test_long_documents_leave_what_others_can_fill(longest):
    lengths, counts = np.array([2, 3, 5, 50, 70, 1000]), np.array([9, 4, 10, 3, 2, 2])
    for budget in range(0, 2400, 7):
        taken = fit_lengths(lengths, counts, budget, longest)
        left = budget - taken @ lengths
        assert (taken >= 0).all() and (taken <= counts).all() and left >= 0
        assert (taken == counts).all() or left < lengths[taken < counts].min()


def test_a_huge_document_costs_no_huge_table():
    lengths, counts = np.array([100, 101, 10_000_000, 3_000_000_000]), np.array([40_000, 70_000, 2, 1])
    taken = fit_lengths(lengths, counts, 1_520_000_000)
    assert taken.tolist() == [40_000, 70_000, 2, 0]
    assert 0 <= 3_015_000_050 - fit_lengths(lengths, counts, 3_015_000_050) @ lengths < 100


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 40), "en", [None, "a", "b", "c"][i % 4], 0) for i in range(800)] + [(None, None, None, "empty", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("length", "size")
    mix = mix_to_budget(docs, F.size(word_array("text")))
    again = sorted(map(str, mix_to_budget(docs, F.size(word_array("text"))).collect()))
    found = mix.collect()
    assert len(found) == len(rows) and sorted(map(str, found)) == again
    assert all(r.taken == r.repeats * r["size"] and r.repeats <= 2 for r in found)
    per_source = {(r.source_size, r.target) for r in found}
    total = sum(r["size"] for r in found)
    assert sum(t for _, t in per_source) == pytest.approx(1.5 * total)
    assert sum(r.taken for r in found) == pytest.approx(1.5 * total, abs=4)


def test_next_row_wraps_around_and_survives_ranges(spark):
    docs = spark.createDataFrame([(i * i, str(i)) for i in range(50)] + [(None, "none")], "doc_id long, text string")
    paired = fingerprints.with_next(docs, "doc_id", F.col("text"), "_next", rows_a_range=7).collect()
    assert {r.text: r._next for r in paired} == {**{str(i): str(i + 1) for i in range(49)}, "49": "none", "none": "0"}


def test_fingerprints_hold_against_edits(spark):
    rng = np.random.default_rng(1)
    words = np.array([f"w{i}" for i in range(600)])
    texts = [" ".join(rng.choice(words, 60)) for _ in range(200)]
    rows = [(t, t + " and more", texts[i - 1]) for i, t in enumerate(texts)] + [(None, "", "...")]
    docs = spark.createDataFrame(rows, "text string, edited string, other string")
    terms = fingerprints.lexicon(docs)
    assert terms
    for name in ("text", "edited", "other"):
        docs = fingerprints.with_fingerprint(docs, terms, f"f_{name}", text_col=name)
    near = docs.select(
        fingerprints.likeness("f_text", "f_edited"), fingerprints.likeness("f_text", "f_other"), fingerprints.as_text("f_text")
    ).collect()
    assert all(r[0] == 1 for r in near) and np.mean([r[1] for r in near[:-1]]) < 0.3 and len({r[2] for r in near}) == 201


def test_quality_rejects_symbol_soup_and_keeps_prose(spark):
    rng = np.random.default_rng(2)
    prose = [" ".join("abcdefgh"[: rng.integers(2, 8)] + str(rng.integers(999)) for _ in range(80)) for _ in range(400)]
    soup = [t.replace(" ", "%%% ") for t in prose[:20]]
    rows = [(i, t, "en" if i % 2 else None, "s", 0) for i, t in enumerate([*prose, *soup, None, "", "short", "a b c " * 40])]
    found = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [i for i in range(400) if not found[i].kept] == []
    assert [i for i in range(400, 424) if found[i].kept] == []
    assert found[423].n_repeat_words == 120 and found[423].base_failed and not found[400].base_failed


def made_up_prose(rng, n, letters="abcdefgh"):
    return [[letters[: rng.integers(2, len(letters))] + str(rng.integers(999)) for _ in range(80)] for _ in range(n)]


def test_each_statistic_can_reject_a_text(spark):
    rng = np.random.default_rng(4)
    prose = made_up_prose(rng, 400)
    # made up for the test: tables with a bar after every word, and short lines of which a third come twice
    tables = [" | ".join(words) for words in prose[:20]]
    lines = [[f"{a} {b}" for a, b in zip(words[::2], words[1::2])] for words in prose[:20]]
    twice = ["\n".join([*own, *rng.permutation(own[:20])]) for own in lines]
    rows = [(i, t, "en", "s", 0) for i, t in enumerate([*map(" ".join, prose), *tables, *twice])]
    found = quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert not any(r.base_failed for r in found) and {r.doc_id for r in found if r.kept} == set(range(400))


def test_common_junk_is_rejected(spark):
    prose = made_up_prose(np.random.default_rng(5), 500)
    # made up for the test: two fifths of the texts have three symbols after every word
    texts = [("%%% " if i < 200 else " ").join(words) for i, words in enumerate(prose)]
    found = quality_verdicts(spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert {r.doc_id for r in found if r.kept} == set(range(200, 500))


def test_small_groups_are_measured_within_their_language(spark):
    rng = np.random.default_rng(6)
    usual, few = made_up_prose(rng, 500), made_up_prose(rng, 60, "abcdefgh" * 4)
    rows = [(" ".join(words), "en", "s" if i < 300 else f"s{i % 5}") for i, words in enumerate(usual)]
    # made up for the test: the last five texts of either language have a bar after every word
    rows += [((" | " if i >= 55 else " ").join(words), "th", f"s{i % 3}") for i, words in enumerate(few)]
    rows += [(" | ".join(words), "en", "s1") for words in usual[:5]]
    docs = spark.createDataFrame([(i, *row, 0) for i, row in enumerate(rows)], SCHEMA)
    found = quality_verdicts(docs).collect()
    assert len(found) == 565 and {r.doc_id for r in found if r.kept} == set(range(555))


def test_repeated_words_are_exact_in_long_texts(spark):
    # the hashes of "a b 416618" and "a b 13736994" agree in their first 48 bits
    words = ["a", "b", "416618", *(f"w{i}" for i in range(40_000)), "a", "b", "13736994"]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join([*words, "w7", "w8", "w9", "w10"]))], "id long, text string")
    assert {r.id: r.n_repeat_words for r in text_counts(docs, keep=["id"]).collect()} == {1: 0, 2: 8}


def test_languages_are_told_apart(spark):
    rng = np.random.default_rng(3)
    say = lambda parts: " ".join("".join(rng.choice(parts, 3)) for _ in range(30))
    texts = [(say(["the", "ing", "er"]), "en") if i % 2 else (say(["eau", "ré", "ou"]), "fr") for i in range(300)]
    model = language_id.train([t for t, _ in texts[:200]], [x for _, x in texts[:200]])
    rows = [*[(t, x) for t, x in texts[200:]], (None, "und"), ("12 !?", "und"), ("", "und")]
    docs = spark.createDataFrame(rows, "text string, score string")
    for found in (
        language_id.predict_language(docs, model, keep={"truth": F.col("score")}),
        language_id.predict_language(docs.where("score = 'und'"), None, keep={"truth": F.col("score")}),
    ):
        assert all(r.lang_pred == r.truth and 0 <= r.score <= 1 for r in found.collect())


def test_languages_of_long_texts_are_learned(spark):
    long = "1 " * 15_000 + "eau réou " * 5_000
    docs = spark.createDataFrame([("the thing", "en"), (long, "fr"), ("12", "de"), ("who", None)], "text string, lang string")
    sample = dict(zip(*reversed(language_id.training_sample(docs))))
    assert sample == {"en": "the thing", "fr": long[30_000:50_000]}


def test_language_sample_holds_each_text_once(spark):
    # made-up texts: a few that repeat very often, many that occur once, one with two labels
    rows = [(i, f"copy number {i % 20}", "en", "s", 0) for i in range(4000)] + [(i, f"single text {i}", "en", "s", 0) for i in range(1500)]
    rows += [(1, "two labels", "de", "s", 0), (2, "two labels", "de", "s", 0), (3, "two labels", "aa", "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    texts, labels = language_id.training_sample(docs)
    assert len(texts) == len(set(texts)) == language_id.SAMPLE_TEXTS + 1
    assert labels[texts.index("two labels")] == "de"
    assert language_id.training_sample(docs.repartition(7)) == (texts, labels)
