"""Quality rules: text statistics, and robust outliers among them per language and source.

Each document becomes a vector of transformed statistics. Per language and
source, a minimum-covariance-determinant (MCD) estimate finds the centre and
scatter of the most compact three quarters of the vectors; documents far from
it by Mahalanobis distance are rejected. All of it is DataFrame functions:
estimates are ordinary grouped aggregates, and documents of a large group are
dealt to many tasks when they are measured. So one source may hold any share of
the corpus, and the number of sources is not limited.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.spread import meet, parts, spread
from vigil.llm.words import stored

BLANKS = r"[\x20\x09-\x0D]+"
MIN_WORDS = 20
REPEAT_WINDOW, MAX_REPEAT_PERCENT = 8, 30

FEATURES = ("length", "symbols", "capitals", "variety")
COMPACT_SHARE = 0.75
#: Chi-square quantile at 0.9999 with four degrees of freedom: one clean document in ten thousand is rejected.
MAX_DISTANCE = 23.51
#: Scatter of the compact part of a four-dimensional normal distribution, as a factor to the whole one's.
CONSISTENCY = 1.486
STEPS = 4
#: Up to so many groups (about 3 MB) their estimates are broadcast; beyond, documents are shuffled to them.
FEW_GROUPS = 10_000
#: Spread below which differences do not matter, and a wider one that counts like PRIOR_ROWS documents.
LEAST_SPREAD, PRIOR_SPREAD, PRIOR_ROWS = 0.04, 0.15, 10
#: Words at which a share's own random spread is as large as that between texts.
EVEN_WORDS = 100


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words inside windows of ``window`` words that occur at least twice in the array."""
    hashes = F.when(F.size(words) > window, F.transform(
        F.sequence(F.lit(1), F.size(words) - window + 1), lambda i: F.xxhash64(F.slice(words, i, window))))

    def covered(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        again = let(ordered, lambda s: F.filter(s, lambda x, i: F.coalesce(
            (x["h"] == F.get(s, i + 1)["h"]), F.lit(False)) | ((i > 0) & (x["h"] == F.get(s, F.greatest(i - 1, F.lit(0)))["h"]))))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
        return F.aggregate(F.sort_array(F.transform(again, lambda x: x["i"])), start, lambda seen, i: F.struct(
            (seen["n"] + i + window - F.greatest(i, seen["reach"])).alias("n"), (i + window).alias("reach")), lambda seen: seen["n"])

    # Most texts repeat no window, which counting distinct ones shows without sorting.
    return F.coalesce(let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h))), F.lit(0))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    source_col: str = "source") -> DataFrame:
    """Counts per document: words, distinct words, their characters, symbols, capitals and repeats."""
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    rows = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[lang_col].cast("string"), F.lit("")).alias("lang"),
                       F.coalesce(docs[source_col].cast("string"), F.lit("")).alias("source"), text.alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    long = lambda c, name: c.cast("long").alias(name)
    return rows.select("doc_id", "lang", "source", let(words_of(F.col("text")), lambda w: F.struct(
        long(F.size(w), "n_words"), long(F.length(F.array_join(w, "")), "word_chars"),
        long(F.size(F.array_distinct(w)), "n_distinct"), long(repeated_words(w), "n_repeat_words"))).alias("w"),
        long(F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")), "n_symbols"),
        long(F.length(F.regexp_replace("text", r"[^A-Z]+", "")), "n_capitals"),
        let(lines, lambda x: long(F.size(x) - F.size(F.array_distinct(x)), "n")).alias("n_dup_lines"),
    ).select("doc_id", "lang", "source", "w.*", "n_symbols", "n_capitals", "n_dup_lines")


def _distance(x: list[Column], centre: str = "m", inverse: str = "k") -> Column:
    """Squared Mahalanobis distance, from the inverse of the scatter's Cholesky factor."""
    total = F.lit(0.0)
    for i in range(len(x)):
        part = sum(((x[j] - F.col(f"{centre}{j}")) * F.col(f"{inverse}{i}{j}") for j in range(i + 1)), F.lit(0.0))
        total += part * part
    return total


def _estimate(rows: DataFrame, group: list[str], x: list[str]) -> DataFrame:
    """Per group: mean m, inverse Cholesky factor k of the scatter, and the log of its determinant."""
    d = range(len(x))
    moments = rows.groupBy(*group).agg(
        F.count("*").alias("n"), *[F.avg(x[i]).alias(f"m{i}") for i in d],
        *[F.covar_pop(x[i], x[j]).alias(f"c{i}{j}") for i in d for j in range(i + 1)])
    for i in d:
        for j in range(i + 1):
            prior = F.lit(PRIOR_SPREAD**2 * PRIOR_ROWS if i == j else 0.0)
            least = LEAST_SPREAD**2 if i == j else 0.0
            c = (F.col(f"c{i}{j}") * CONSISTENCY * F.col("n") + prior) / (F.col("n") + PRIOR_ROWS) + least
            c = c - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            moments = moments.withColumn(f"l{i}{j}", F.sqrt(c) if i == j else c / F.col(f"l{j}{j}"))
        for j in range(i + 1):
            inner = sum((F.col(f"l{i}{k}") * F.col(f"k{k}{j}") for k in range(j, i)), F.lit(0.0))
            moments = moments.withColumn(f"k{i}{j}", (F.lit(float(i == j)) - inner) / F.col(f"l{i}{i}"))
    return moments.select(*group, sum((F.log(f"l{i}{i}") for i in d), F.lit(0.0)).alias("spread"),
                          *[f"m{i}" for i in d], *[f"k{i}{j}" for i in d for j in range(i + 1)])


def robust_distances(rows: DataFrame, group: list[str], x: list[str], few: bool, steps: int = STEPS) -> DataFrame:
    """Per group, the MCD centre and scatter of the columns ``x``, ready for Mahalanobis distances.

    Two starts, both free of chance, are improved by concentration steps: keep
    the three quarters of a group nearest to the current estimate and estimate
    again. Per group the estimate with the smaller determinant is returned.
    Rows also have the ``parts`` of their group and their own ``part``; the
    result has ``parts``. ``few`` says that there are at most ``FEW_GROUPS``.
    """
    whole = [*group, "parts"]
    middle = rows.groupBy(*whole).agg(*[F.percentile_approx(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(f"q_{c}") for c in x])
    middle = stored(middle, "quartiles")
    near = meet(rows, middle, group, few=few)
    scaled = [(F.col(c) - F.col(f"q_{c}")[1]) / (F.col(f"q_{c}")[2] - F.col(f"q_{c}")[0] + LEAST_SPREAD) for c in x]
    found = None
    for start in (sum((s * s for s in scaled), F.lit(0.0)), F.greatest(*[F.abs(s) for s in scaled])):
        measured = near.select(*whole, "part", *x, start.alias("d2"))
        for _ in range(steps):
            limit = measured.groupBy(*whole).agg(F.percentile_approx("d2", COMPACT_SHARE, 1000).alias("limit"))
            estimate = stored(_estimate(meet(measured, limit, group, few=few).where("d2 <= limit"), whole, x), "scatter")
            measured = meet(rows, estimate, group, few=few).select(*whole, "part", *x, _distance([F.col(c) for c in x]).alias("d2"))
        found = estimate if found is None else found.unionByName(estimate)
    best = F.min_by(F.struct(*[c for c in found.columns if c not in whole]), "spread").alias("best")
    return found.groupBy(*whole).agg(best).select(*whole, "best.*")


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source") -> DataFrame:
    """Judge every document by fixed rules and by its distance from its language and source.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, distance``. ``base_failed``: fewer than
    20 words, or over 30 % of them inside repeated eight-word windows.
    ``distance`` is the squared robust distance, null where ``base_failed``.

    The vector holds the logarithm of the mean word length, the square roots of
    the shares of symbols and capitals, and the logarithm of the number of
    distinct words over that of all words. Short texts scatter more by chance, so their differences from the group's
    median are scaled down.

    A null text has no words and fails. Null languages and sources count as
    empty strings. Repeated rows are judged alike. An empty table gives no rows.
    """
    stats = text_statistics(docs, id_col, text_col, lang_col, source_col)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    share = lambda a, b: F.sqrt(F.col(a) / F.greatest(F.col(b), F.lit(1)))
    raw = {"length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
           "symbols": share("n_symbols", "word_chars"), "capitals": share("n_capitals", "word_chars"),
           "variety": F.log(F.greatest(F.col("n_distinct"), F.lit(1))) / F.log(F.greatest(F.col("n_words"), F.lit(2)))}
    stats = stored(stats.select("*", failed.alias("base_failed"), *[raw[f].alias(f) for f in FEATURES],
                                F.monotonically_increasing_id().alias("row")), "statistics")
    group = ["lang", "source"]
    medians = stored(stats.groupBy(*group).agg(parts(F.count("*"), stats.count()), *[
        F.percentile_approx(F.when(~F.col("base_failed"), F.col(f)), 0.5, 1000).alias(f"mid_{f}") for f in FEATURES]), "medians")
    few = medians.count() <= FEW_GROUPS
    weight = F.sqrt(F.col("n_words") / (F.col("n_words") + EVEN_WORDS))
    vectors = stored(meet(spread(stats, medians, group, F.col("row")), medians, group, few=few).withColumns(
        {f: (F.col(f) - F.col(f"mid_{f}")) * weight for f in FEATURES}).drop("row", *[f"mid_{f}" for f in FEATURES]), "vectors")
    scatter = robust_distances(vectors.where(~F.col("base_failed")).select(*group, "parts", "part", *FEATURES), group, list(FEATURES), few)
    judged = meet(vectors, scatter, group, "left", few).withColumn(
        "distance", F.when(~F.col("base_failed"), _distance([F.col(f) for f in FEATURES])))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)).alias("kept"), "distance")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every row of ``documents``."""
    return quality_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
