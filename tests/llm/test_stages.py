"""The stages of corpus preparation on made-up documents with nulls, repeats, ties and extra columns."""

import os
from collections import defaultdict

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import stages

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars int, "
    "n_removed string, text_hash string, _id string, _repeats string"  # these clash with inner names
)


def documents(spark):
    words = lambda a, b: " ".join(f"word{i}" for i in range(a, b))
    passage = words(9000, 9020)
    texts = [words(100 * i, 100 * i + 60) for i in range(12)]
    texts += [texts[0], texts[1] + " more", f"{words(5000, 5030)} {passage}", f"{words(6000, 6030)} {passage}", passage, None, "", "short"]
    rows = [(i, t, "en", ["a", "b", None][i % 3], len(t or ""), "r", "h", "i", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[2], "en", "a", 1, None, None, None, None), rows[3]], SCHEMA)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    kept = stages.keep_one_of_each_group(spark, docs, "")
    assert kept.schema == docs.schema
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted([*range(12), 3, *range(14, 20)]) and None in ids


def test_repeated_passages_are_cut(spark):
    docs = documents(spark)
    cut = stages.cut_repeated_passages(spark, docs, "")
    assert cut.columns == docs.columns
    texts = {r.doc_id: r for r in cut.collect()}
    assert "word9000" in texts[14].text and "word9000" not in texts[15].text and "word6029" in texts[15].text
    assert 16 not in texts and 12 not in texts  # nothing is left of them
    assert all(r.n_chars == len(r.text) and r.n_removed == "r" for r in texts.values() if r.doc_id is not None)


def test_the_mix_takes_whole_rows(spark):
    docs = documents(spark)
    mixed = stages.mix_sources(spark, docs, "")
    assert mixed.schema == docs.schema
    rows = {tuple(r) for r in docs.collect()}
    taken = [tuple(r) for r in mixed.collect()]
    assert taken and set(taken) <= rows


def test_packed_sequences_decode_to_the_texts(spark):
    docs = documents(spark).where(F.col("doc_id") != 3)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = defaultdict(list)
    for r in stages.pack_documents(spark, docs, "").orderBy("doc_id", "piece").collect():
        pieces[r.doc_id] += r.ids
    for r in docs.collect():
        assert pieces[r.doc_id][-1] == 0
        assert tokenizer.decode(pieces[r.doc_id][:-1], skip_special_tokens=False) == (r.text or "")
