"""Language identification: averaged embeddings of hashed subwords under a linear softmax.

A text is the mean of the embeddings of its 3- and 4-byte subwords. The model
is trained by stochastic gradient descent in numpy on a bounded sample and
calibrated on texts held back from it; the sum over a text then needs only one
table row per subword, so prediction reads every whole text at memory speed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.word_tokens import text_blocks

BUCKETS = 1 << 16
DIMENSIONS = 16

#: Texts learned from per language, and characters of each: together they bound the sample.
SAMPLE_TEXTS, SAMPLE_CHARS = 1_000, 20_000

#: Share of right answers on held-back texts that the rejection threshold may cost.
REJECTED_SHARE = 0.01


def subwords(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the texts' subwords one after another, and how many each text has (at least 2)."""
    encoded = [b"\n" + t.lower().encode("utf-8", "surrogatepass") + b"\n\n\n" for t in texts]
    raw = np.frombuffer(b"".join(encoded), np.uint8).astype(np.uint32)
    three = raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16
    spread = lambda gram, odd: (gram * np.uint32(odd)) >> np.uint32(16)
    pairs = np.stack([spread(three, 2654435761), spread(three | raw[3:] << 24, 2246822519)], axis=1)
    sizes = np.array([len(e) for e in encoded])
    # subwords that would run on into the next text are left out
    inside = np.ones(len(raw), bool)
    for back in (1, 2, 3):
        inside[np.cumsum(sizes) - back] = False
    return pairs[inside[: len(pairs)]].ravel().astype(np.int64), 2 * (sizes - 3)


@dataclass(frozen=True)
class LanguageModel:
    """What a trained model needs for prediction; ``table`` holds each bucket's say for each language."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    threshold: float

    def probabilities(self, texts: list[str]) -> np.ndarray:
        buckets, counts = subwords(texts)
        starts = np.cumsum(counts) - counts
        logits = np.add.reduceat(self.table[buckets], starts, axis=0) / counts[:, None] + self.bias
        return _softmax(logits)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], *, epochs: int = 3, rate: float = 2.0, seed: int = 7) -> LanguageModel:
    """Learn from texts in any order; a fifth of them is held back to set temperature and rejection threshold."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    answer = np.searchsorted(languages, labels)
    order = rng.permutation(len(texts))
    held, learned = np.split(order, [len(order) // 5])
    bags = {i: np.unique(subwords([texts[i]])[0], return_counts=True) for i in learned.tolist()}
    for epoch in range(epochs):
        for i in rng.permutation(learned).tolist():
            buckets, counts = bags[i]
            share = (counts / counts.sum()).astype(np.float32)
            mean = share @ embed[buckets]
            error = _softmax(mean @ weights + bias)
            error[answer[i]] -= 1
            step = rate / (1 + epoch)
            back = weights @ error
            weights -= 0.1 * step * np.outer(mean, error)
            bias -= 0.01 * step * error
            embed[buckets] -= step * np.outer(share, back)
    model = LanguageModel(languages, embed @ weights, bias, 0.0)
    if not len(held):
        return model
    # temperature: the one under which the held-back answers are most likely
    logits = np.log(model.probabilities([texts[i] for i in held]) + 1e-12)
    truth = (np.arange(len(held)), answer[held])
    best = max(np.geomspace(0.1, 20, 60), key=lambda k: np.log(_softmax(k * logits)[truth] + 1e-12).sum())
    scores = _softmax(best * logits)
    right = scores.max(axis=1)[scores.argmax(axis=1) == answer[held]]
    threshold = float(np.quantile(right, REJECTED_SHARE)) if len(right) else 0.0
    return LanguageModel(languages, (best * model.table).astype(np.float32), best * bias, threshold)


def training_sample(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], list[str]]:
    """Texts and languages to learn from: per language, ``SAMPLE_TEXTS`` different texts drawn by their hash.

    Of a text over ``SAMPLE_CHARS`` characters, as many from its first letter on are learned from.
    """
    excerpt = F.when(F.length(text_col) <= SAMPLE_CHARS, F.col(text_col)).otherwise(
        F.regexp_extract(text_col, rf"(?s)\p{{L}}.{{0,{SAMPLE_CHARS - 1}}}", 0)
    )
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    draw = F.xxhash64(text_col).alias("draw")
    # a text counts once, however often it repeats; of several labels the commonest holds, ties to the first
    counts = labelled.select(F.col(lang_col).alias("lang"), draw).groupBy("draw", "lang").count()
    distinct = counts.groupBy("draw").agg(F.min_by("lang", F.struct(-F.col("count"), "lang")).alias("lang"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    drawn = distinct.withColumn("_n", order).where(F.col("_n") <= SAMPLE_TEXTS).select("draw", "lang")
    # at most SAMPLE_TEXTS rows a language, and equal texts have equal excerpts
    texts = labelled.select(draw, excerpt.alias("text")).join(F.broadcast(drawn), "draw")
    found = sorted(texts.groupBy("draw", "lang").agg(F.min("text").alias("text")).collect())
    return [r["text"] for r in found], [r["lang"] for r in found]


def predict_language(
    docs: DataFrame, model: LanguageModel | None, *, keep: dict[str, Column], text_col: str = "text"
) -> DataFrame:
    """Per row of ``docs``: the ``keep`` columns, lang_pred, score and accepted, from the whole text alone.

    Null texts and texts without a letter are ``und`` with score 0 and not
    accepted; so is everything if there was nothing to learn from. Others get
    the likeliest language and its calibrated probability, accepted if that
    reaches the model's threshold.
    """
    names = list(keep)
    rows = docs.select(
        *[c.alias(name) for name, c in keep.items()],
        F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)).alias("_text"),
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(names)).to_pylist()
            for block in text_blocks([t or "" for t in texts]):
                own = texts[block]
                lang, score = ["und"] * len(own), np.zeros(len(own))
                at = [i for i, t in enumerate(own) if t is not None]
                if at and model is not None:
                    p = model.probabilities([own[i] for i in at])
                    score[at] = p.max(axis=1)
                    for i, k in zip(at, p.argmax(axis=1)):
                        lang[i] = model.languages[k]
                accepted = [x != "und" and s >= model.threshold for x, s in zip(lang, score)]
                kept = [batch.column(k).slice(block.start, len(own)) for k in range(len(names))]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(lang, pa.string()), pa.array(score), pa.array(accepted, pa.bool_())],
                    names=[*names, "lang_pred", "score", "accepted"],
                )

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(predict, f"{kinds}, lang_pred string, score double, accepted boolean")
