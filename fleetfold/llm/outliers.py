"""Quality rules: robust multivariate outliers among per-document text statistics.

A few fixed rules catch documents that are bad on any corpus. The rest are
judged against their own kind: for every language and source, the minimum
covariance determinant (MCD) finds the centre and spread of the most compact
part of the documents, and documents far from it by Mahalanobis distance go.
"""

from __future__ import annotations

from collections import Counter
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetfold.llm.common import packed, store
from fleetfold.session import checkpoint

SYMBOLS = "#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Transformed statistics, each with the smallest spread it is taken to have.
# Most clean documents share the value 0 in several of them; without a floor
# their spread would be 0 and any other value would be infinitely far away. The
# floors are low enough for each statistic to reject a document alone: where
# repetition is unusual, half the lines or 45% of the words are too much. A third of
# the lines is not, as short clean documents have one line of three twice.
FEATURES = {
    "word_length": 0.05,
    "symbols": 0.04,
    "capitals": 0.04,
    "punctuation": 0.04,
    "dup_lines": 0.075,
    "repeat_words": 0.07,
}

PARTS = 8  # keys over which the rows of one group are spread when they meet its estimate

_P = len(FEATURES)
_PAIRS = [(i, j) for i in range(_P) for j in range(i, _P)]


def _repeated_words(words: list[bytes]) -> int:
    """How many words stand in a three-word window that occurs more than once."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    n, end = 0, 0  # words before `end` are counted already
    for i, w in enumerate(windows):
        if times[w] > 1:
            n += i + 3 - max(i, end)
            end = i + 3
    return n


def _statistics(text: str | None) -> tuple:
    data = (text or "").encode()
    words = data.split()
    n = len(words)
    if not n:
        return (0, 0, 0, 0, 0, [0.0] * _P)
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    dup_lines = len(lines) - len(set(lines)) if len(lines) > 1 else 0
    byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    chars = int(byte.sum() - byte[0x80:0xC0].sum() - byte[9:14].sum() - byte[32])
    symbols = int(sum(byte[ord(c)] for c in SYMBOLS))
    capitals = int(byte[65:91].sum())
    marks = int(byte[33:48].sum() + byte[58:65].sum() + byte[91:97].sum() + byte[123:127].sum())
    repeated = _repeated_words(words)
    features = [
        float(np.log(chars / n)),
        (symbols / chars) ** 0.5,
        (capitals / chars) ** 0.5,
        (marks / chars) ** 0.5,
        dup_lines / len(lines),
        repeated / n,
    ]
    return (n, chars, symbols, dup_lines, repeated, features)


_STATISTICS = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]).add(
    "features", T.ArrayType(T.DoubleType())
)


@F.pandas_udf(_STATISTICS)
def text_statistics(text: pd.Series) -> pd.DataFrame:
    """Counts and transformed statistics of whole texts; null counts as empty."""
    return pd.DataFrame([_statistics(x) for x in text], columns=[*COUNTS, "features"])


def chi_square_quantile(q: float, dof: int) -> float:
    """Wilson and Hilferty's approximation."""
    k = 2 / (9 * dof)
    return dof * (1 - k + NormalDist().inv_cdf(q) * k**0.5) ** 3


# Squared Mahalanobis distance of `features` from `centre`; `precision` has the
# upper triangle of the inverse covariance row by row.
DISTANCE = "greatest(0D, " + " + ".join(
    f"{1 if i == j else 2} * precision[{k}] * (features[{i}] - centre[{i}]) * (features[{j}] - centre[{j}])"
    for k, (i, j) in enumerate(_PAIRS)
) + ")"


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _precision(n: pd.Series, sums: pd.Series, products: pd.Series) -> pd.Series:
    """Inverse covariance, its spread held above the floors of ``FEATURES``."""
    floor = np.diag([s * s for s in FEATURES.values()])
    out = []
    for count, s, q in zip(n, sums, products):
        mean = np.asarray(s) / count
        cov = np.zeros((_P, _P))
        for k, (i, j) in enumerate(_PAIRS):
            cov[i, j] = cov[j, i] = q[k] / count - mean[i] * mean[j]
        inverse = np.linalg.inv(cov + floor)
        out.append([inverse[i, j] for i, j in _PAIRS])
    return pd.Series(out)


def _strata(rows: DataFrame, least: int) -> DataFrame:
    """Which group judges each language and source: itself, or a wider one when small."""
    counts = rows.groupBy("lang", "source", "key").agg(F.count(F.lit(1)).alias("n"))
    small = F.when(F.col("n") < least, F.col("n"))
    in_lang = F.sum(small).over(Window.partitionBy("lang"))
    name = lambda kind, *cols: F.to_json(F.struct(F.lit(kind).alias("by"), *cols))
    return counts.select(
        "key",
        F.when(F.col("n") >= least, name("source", "key"))
        .when(in_lang >= least, name("language", "lang"))
        .otherwise(name("all"))
        .alias("_stratum"),
    )


def _with_estimate(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Each row beside the estimate of its group.

    The join key is finer than the group, so the sums over a group that follow
    are first made where the rows lie, and a group with very many rows is not
    gathered in one task.
    """
    each = estimate.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return rows.join(each, ["_stratum", "part"])


def fit_mcd(rows: DataFrame, share: float = 0.75, steps: int = 6) -> DataFrame:
    """Minimum-covariance-determinant centre and precision per ``_stratum``.

    ``rows`` has ``_stratum``, ``features`` and ``part``, a number below
    ``PARTS`` that divides each group about evenly. Starting from medians and median
    deviations, each concentration step takes the ``share`` of all rows nearest
    to the current estimate and estimates anew from them, which never raises
    the determinant. The nearest rows are found without sorting: rows are summed
    per narrow band of distance, and the bands are added up from the inside, so
    a group of any size is pre-aggregated before its shuffle.

    Returns ``_stratum, centre, precision, scale``: distances are to be divided
    by ``scale``, which makes them comparable with a chi-square distribution.
    """
    each = lambda sql: "array(" + ", ".join(sql.format(i=i) for i in range(_P)) + ")"
    medians = checkpoint(
        rows.groupBy("_stratum").agg(F.expr(each("percentile_approx(features[{i}], 0.5, 1000)")).alias("centre"))
    )
    spread = (
        _with_estimate(rows, medians)
        .groupBy("_stratum")
        .agg(
            F.first("centre").alias("centre"),
            F.expr(each("percentile_approx(abs(features[{i}] - centre[{i}]), 0.5, 1000)")).alias("mad"),
        )
    )
    floors = list(FEATURES.values())
    start = ", ".join(
        f"1 / (power(1.4826 * mad[{i}], 2) + {floors[i] ** 2})" if i == j else "0D" for i, j in _PAIRS
    )
    estimate = checkpoint(spread.selectExpr("_stratum", "centre", f"array({start}) AS precision"))
    moments = [f"sum(features[{i}]) AS s{i}" for i in range(_P)]
    moments += [f"sum(features[{i}] * features[{j}]) AS q{k}" for k, (i, j) in enumerate(_PAIRS)]
    # Bands number a few hundred per group, whatever the group's size.
    inner = Window.partitionBy("_stratum").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    outside = F.coalesce(F.sum("n").over(inner), F.lit(0)) >= share * F.sum("n").over(
        Window.partitionBy("_stratum")
    )
    sums = "array(" + ", ".join(f"sum(s{i})" for i in range(_P)) + ") AS sums"
    products = "array(" + ", ".join(f"sum(q{k})" for k in range(len(_PAIRS))) + ") AS products"
    for _ in range(steps):
        banded = _with_estimate(rows, estimate).withColumn(
            "band", F.expr(f"ceil(16 * log2({DISTANCE} + 1e-6))")
        )
        bands = banded.groupBy("_stratum", "band").agg(
            F.count(F.lit(1)).alias("n"), *[F.expr(m) for m in moments]
        )
        nearest = (
            bands.withColumn("outside", outside)
            .filter("NOT outside")
            .groupBy("_stratum")
            .agg(F.sum("n").alias("n"), F.expr(sums), F.expr(products))
        )
        estimate = checkpoint(
            nearest.select(
                "_stratum",
                F.expr("transform(sums, s -> s / n)").alias("centre"),
                _precision("n", "sums", "products").alias("precision"),
            )
        )
    edge = (
        _with_estimate(rows, estimate)
        .groupBy("_stratum")
        .agg(F.expr(f"percentile_approx({DISTANCE}, {share}, 1000)").alias("edge"))
    )
    scale = F.greatest(F.col("edge") / chi_square_quantile(share, _P), F.lit(1.0))
    return checkpoint(estimate.join(edge, "_stratum").withColumn("scale", scale).drop("edge"))


def judge_quality(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    confidence: float = 1 - 1e-6,
    least: int = 200,
    keep_text: bool = True,
) -> DataFrame:
    """Add text counts, ``base_failed`` and ``kept`` to every row of ``docs``.

    A document fails the base rules with fewer than 50 words or with more than
    half its words in repeated three-word windows. One that passes is kept unless
    its distance from the robust centre of its language and source exceeds the
    chi-square quantile ``confidence``. The documents that pass the base rules
    make the estimates. Groups of fewer than ``least`` documents are judged with
    the other small groups of their language, or of all languages.

    Null texts count as empty and fail; null languages and sources are groups
    of their own; equal rows get equal verdicts; an empty table stays empty.
    Input columns with the name of an added one are replaced. ``keep_text=False``
    leaves the text out of the result.
    """
    added = [*COUNTS, "features", "base_failed", "kept", "distance"]
    keep = [c for c in docs.columns if c.lower() not in added]
    if not keep_text:
        keep.remove(text)
    group = [F.col(lang).alias("lang"), F.col(source).alias("source")]
    rows = docs.select(packed(keep), *group, text_statistics(F.col(text)).alias("s"))
    rows = rows.withColumn("key", F.to_json(F.struct("lang", "source")))
    part = F.pmod(F.monotonically_increasing_id(), F.lit(PARTS)).cast("int").alias("part")
    rows = store(rows.select("_in", "lang", "source", "key", part, "s.*"), "quality")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    judged = rows.filter("NOT base_failed").select("lang", "source", "key", "part", "features")
    strata = checkpoint(_strata(judged, least))
    estimates = fit_mcd(judged.join(strata, "key").select("_stratum", "part", "features"))
    limits = strata.join(estimates, "_stratum").drop("_stratum")
    far = F.expr(DISTANCE) / F.col("scale")
    near = F.coalesce(far <= chi_square_quantile(confidence, _P), F.lit(True))
    return rows.join(limits, "key", "left").select(
        "_in.*",
        *COUNTS,
        "base_failed",
        (~F.col("base_failed") & near).alias("kept"),
        F.sqrt(far).alias("distance"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text counts and the quality verdict of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    # The text is needed for its statistics only and is not stored again.
    judged = judge_quality(docs.select("doc_id", "text", "lang", "source"), keep_text=False)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
