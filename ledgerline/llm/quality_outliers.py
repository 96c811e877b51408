"""Quality rules: reject documents whose text statistics lie far outside those of their language and source.

Every text is reduced to a few counts. Per language and source, location and
scatter of the transformed counts are estimated robustly, by the minimum
covariance determinant: the half of the documents that varies least decides,
so junk can't hide by being common. A document is rejected when its
Mahalanobis distance from its group exceeds a chi-square cut.

Everything is DataFrame expressions and grouped aggregates: each text stays
in its row, and a group of any size is only ever summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import SPACE, whole_text, word_array
from ledgerline.plans.storage import ensure_checkpoint_dir

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _share(count: str) -> Column:
    return F.col(count) / F.greatest("n_words", F.lit(1))


def text_features() -> list[tuple[Column, float]]:
    """Statistics compared between documents, each with the spread below which a difference means nothing.

    The spreads are small enough for each statistic to reject a text by itself.
    """
    return [
        (F.log(F.greatest(_share("word_chars"), F.lit(1.0))), 0.15),
        (_share("n_symbols"), 0.05),
        (F.log1p(100 * _share("n_dup_lines")), 0.5),
        (_share("n_repeat_words"), 0.1),
    ]


def text_counts(docs: DataFrame, *, keep: list[str], text_col: str = "text") -> DataFrame:
    """``keep`` columns plus counts of every whole text: the columns in ``COUNTS``, all long.

    n_words words; word_chars their characters; n_symbols characters of
    ``#*$%&|<>``; n_dup_lines lines with a word that equal an earlier line;
    n_repeat_words words inside three-word windows that occur more than once in
    the text, first occurrences included. A null text has no words or lines.
    """
    text = whole_text(text_col)
    rows = docs.select(*keep, text.alias("_text"), word_array(text_col).alias("_words"))
    n = F.size("_words")
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    rows = rows.select(
        *keep,
        n.cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    # Each three-word window as its hash and its place. Sorted, equal windows are neighbours.
    window = lambda h, i: F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2))
    rows = rows.select(
        *keep,
        *COUNTS[:4],
        F.sort_array(
            F.transform(
                F.slice("_hashes", 1, F.greatest(F.size("_hashes") - 2, F.lit(0))),
                lambda h, i: F.struct(window(h, i).alias("hash"), i.alias("place")),
            )
        ).alias("_windows"),
    )
    same = lambda w, i: w["hash"] == F.get("_windows", i)["hash"]
    rows = rows.select(
        *keep,
        *COUNTS[:4],
        F.sort_array(
            F.transform(
                F.filter("_windows", lambda w, i: same(w, i + 1) | same(w, i - 1)),
                lambda w: w["place"],
            )
        ).alias("_at"),
    )
    # each repeated window covers three words, less what the next one covers too
    covered = F.aggregate(
        F.transform("_at", lambda at, i: F.least(F.coalesce(F.get("_at", i + 1), at + 3) - at, F.lit(3))),
        F.lit(0).cast("long"),
        lambda total, k: total + k,
    )
    return rows.select(*keep, *COUNTS[:4], covered.alias("n_repeat_words"))


#: The 0.9999 quantile of the chi-square distribution with as many degrees as there are statistics.
CHI2_CUT = 23.51

#: Share of a group that decides, steps that concentrate on it, and steps that then take in all rows within the cut.
CORE_SHARE, STEPS, WIDENING_STEPS = 0.5, 3, 2

#: The smallest group with its own estimates.
LEAST_GROUP = 200


def _factor(spreads: list[float], cov) -> list[list[Column]]:
    """Cholesky factor of the covariance ``cov(i, j)`` widened by the given spreads, as column expressions."""
    low: list[list[Column]] = []
    for i, spread in enumerate(spreads):
        row: list[Column] = []
        for j in range(i):
            row.append((cov(i, j) - sum((row[k] * low[j][k] for k in range(j)), F.lit(0.0))) / low[j][j])
        row.append(F.sqrt(F.greatest(cov(i, i) - sum((x * x for x in row), F.lit(0.0)), F.lit(0.0)) + spread**2))
        low.append(row)
    return low


def _distance(d: int) -> Column:
    """Squared Mahalanobis distance of the statistics x0, x1, ... from centre m0, ... given factor l00, l10, ..."""
    solved: list[Column] = []
    for i in range(d):
        rest = F.col(f"_x{i}") - F.col(f"_m{i}")
        for j in range(i):
            rest = rest - F.col(f"_l{i}{j}") * solved[j]
        solved.append(rest / F.col(f"_l{i}{i}"))
    return sum((x * x for x in solved), F.lit(0.0))


def _with_factor(estimates: DataFrame, spreads: list[float]) -> DataFrame:
    """Per group: centre and Cholesky factor, written out so that later steps start from a few rows."""
    d = len(spreads)
    low = _factor(spreads, lambda i, j: F.coalesce(F.col(f"_c{i}{j}"), F.lit(0.0)))
    return estimates.select(
        "_group",
        *[f"_m{i}" for i in range(d)],
        *[low[i][j].alias(f"_l{i}{j}") for i in range(d) for j in range(i + 1)],
    ).checkpoint()


def outlier_distances(rows: DataFrame, spreads: list[float]) -> DataFrame:
    """Add _distance: each row's squared robust distance from its _group, given statistics _x0, _x1, ...

    Minimum covariance determinant by concentration steps: from medians and
    spreads between quartiles, keep the nearest rows, estimate centre and
    covariance from them, and repeat; each step lowers the determinant. The
    core varies less than its group, so the last steps estimate from all rows
    within the chi-square cut.
    ``rows`` is read several times, so pass a checkpointed table.
    """
    d = len(spreads)
    quartiles = rows.groupBy("_group").agg(
        *[F.percentile_approx(f"_x{i}", [0.25, 0.5, 0.75], 1000).alias(f"_q{i}") for i in range(d)]
    )
    start = quartiles.select(
        "_group",
        *[F.col(f"_q{i}")[1].alias(f"_m{i}") for i in range(d)],
        *[
            (F.pow((F.col(f"_q{i}")[2] - F.col(f"_q{i}")[0]) / 1.349, 2) if i == j else F.lit(0.0)).alias(f"_c{i}{j}")
            for i in range(d)
            for j in range(i + 1)
        ],
    )
    estimates = _with_factor(start, spreads)
    for step in range(STEPS + WIDENING_STEPS):
        measured = rows.join(estimates, "_group").select(*rows.columns, _distance(d).alias("_distance"))
        cuts = measured.groupBy("_group").agg(F.percentile_approx("_distance", CORE_SHARE, 1000).alias("_cut"))
        cut = F.col("_cut") if step < STEPS else F.greatest("_cut", F.lit(CHI2_CUT))
        core = measured.join(cuts, "_group").where(F.col("_distance") <= cut)
        estimates = _with_factor(
            core.groupBy("_group").agg(
                *[F.avg(f"_x{i}").alias(f"_m{i}") for i in range(d)],
                *[F.covar_pop(f"_x{i}", f"_x{j}").alias(f"_c{i}{j}") for i in range(d) for j in range(i + 1)],
            ),
            spreads,
        )
    return rows.join(estimates, "_group").select(*rows.columns, _distance(d).alias("_distance"))


def quality_verdicts(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_cols: tuple[str, ...] = ("lang", "source"),
    min_words: int = 50,
    most_repeated: float = 0.5,
) -> DataFrame:
    """Per row of ``docs``: id_col, the counts in ``COUNTS``, base_failed, distance and kept.

    A text fails the base rules with fewer than ``min_words`` words or more
    than ``most_repeated`` of them in repeated windows; it takes no part in the
    estimates and has no distance. Others are kept if their distance is within
    the chi-square cut. Null group values form groups of their own. Texts of a
    group of fewer than ``LEAST_GROUP`` are measured against all texts that
    share its first group value, the language, however few: never against
    other languages. Repeated rows stay repeated.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    named = docs.select(
        F.col(id_col).alias("_id"),
        F.to_json(F.struct(*group_cols)).alias("_own"),
        F.to_json(F.struct(F.lit("all").alias("of"), group_cols[0])).alias("_all"),
        F.col(text_col).alias("_body"),
    )
    repeated = F.col("n_repeat_words") > F.lit(most_repeated) * F.col("n_words")
    features = text_features()
    counted = (
        text_counts(named, keep=["_id", "_own", "_all"], text_col="_body")
        .withColumn("base_failed", (F.col("n_words") < min_words) | repeated)
        .select("*", *[x.alias(f"_x{i}") for i, (x, _) in enumerate(features)])
        .checkpoint()
    )
    passed = counted.where(~F.col("base_failed"))
    sizes = passed.groupBy("_all", "_own").agg(F.count("*").alias("_size"))
    least = sizes.groupBy("_all").agg(F.min("_size").alias("_least"))
    large = F.col("_size") >= LEAST_GROUP
    # a text of a large group also counts for its language where a small group needs that
    groups = sizes.join(least, "_all").select(
        "_own",
        large.alias("_large"),
        F.explode(
            F.when(large & (F.col("_least") >= LEAST_GROUP), F.array("_own"))
            .when(large, F.array("_own", "_all"))
            .otherwise(F.array("_all"))
        ).alias("_group"),
    )
    judged = F.col("_large") == (F.col("_group") == F.col("_own"))
    grouped = passed.join(groups, "_own").withColumn("_judged", judged)
    columns = [F.col("_id").alias(id_col), *COUNTS, "base_failed"]
    measured = outlier_distances(grouped, [spread for _, spread in features]).where("_judged").select(
        *columns, F.col("_distance").alias("distance"), (F.col("_distance") <= CHI2_CUT).alias("kept")
    )
    failed = counted.where("base_failed").select(
        *columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")
    )
    return measured.unionByName(failed)
