"""Groups of spelling variants: rare words one edit away from a much more frequent one.

Candidate pairs come from asymmetric chunks. The shorter word of a pair is cut
into two disjoint chunks. A single edit hits only one of them, so the longer
word still contains the other one: the first chunk at its own place, the
second one moved by at most one. The longer word therefore looks up the pieces
of itself that lie at these places. A chunk alone would gather every word with
the same half, so the half that was hit is cut in two again by the same rule,
and its untouched part joins the key. Words that meet share three quarters of
their letters; each pair is then verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import Words, chunks, stored
from vigil.session import ship_package

MIN_LENGTH = 5
MIN_COUNT = 3
_ASCII_LETTERS = np.isin(np.arange(256), np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))


def latin_letters(data: np.ndarray) -> np.ndarray:
    """Which UTF-8 bytes belong to A-Z, a-z or U+00C0 to U+00FF: the latter are a byte C3 and its follower."""
    inside = _ASCII_LETTERS[data]
    lead = data == 0xC3
    inside[lead] = True
    inside[1:] |= lead[:-1]
    return inside


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """``(word, n)``: runs of Latin letters with A-Z in lower case, and how often each occurs in all texts."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches):
            words = Words(table["text"], latin_letters, lower=True)
            found = pa.table({"word": words.vocabulary.cast(pa.string()),
                              "n": np.bincount(words.codes, minlength=len(words.vocabulary)).astype(np.int64)})
            yield from found.filter(pc.greater_equal(pc.utf8_length(found["word"]), min_length)).to_batches()

    texts = docs.select(docs[text_col].cast("string").alias("text")).where("text is not null")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _keys(word: Column, size: Column, moved: int) -> Column:
    """The lookup keys of a word for pairs whose shorter word has ``size`` letters.

    Key i leaves out quarter i, where the edit may be. What lies behind it is
    found ``moved`` letters later in the longer word.
    """
    half = F.floor(size / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((size - half) / 2), size]
    return F.array(*[F.xxhash64(size, F.lit(i), F.substr(word, F.lit(1), cuts[i].cast("int")), F.substr(word, (cuts[i + 1] + moved + 1).cast("int")))
                     for i in range(4)])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``(a, a_n, b, b_n)`` of words that differ by one inserted, deleted or replaced letter, each pair once."""
    size = F.length("word")
    short = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(_keys(F.col("word"), size, 0)).alias("key"))
    same = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.lit(0).alias("moved"), F.explode(_keys(F.col("word"), size, 0)).alias("key"))
    longer = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.lit(1).alias("moved"), F.explode(_keys(F.col("word"), size - 1, 1)).alias("key"))
    met = short.join(same.unionByName(longer), "key").where(
        (F.length("b") == F.length("a") + F.col("moved")) & ((F.col("moved") == 1) | (F.col("a") < F.col("b"))))
    return met.where(F.levenshtein("a", "b", 1) == 1).select("a", "a_n", "b", "b_n").distinct()


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Every frequent enough word with the more frequent spelling it is probably a variant of.

    ``form`` is the most frequent word one edit away (ties: the first in
    code-point order) if it occurs at least twice as often; ``root`` is where
    the chain of forms ends, and names the group. ``n_near`` counts all words one
    edit away. Null and empty texts hold no words; repeated rows count as
    often as they occur; without words the result is empty.
    """
    words = stored(word_counts(docs, text_col, min_length).where(F.col("n") >= min_count), "spelling-words")
    pairs = near_words(words)
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    is_variant = -F.col("best.rank") >= 2 * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", F.when(is_variant, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_variant, -F.col("best.rank")).alias("form_n")), "spelling-forms")

    # Counts at least double with every link, which bounds the longest chain. Each join doubles the links followed.
    most = found.agg(F.max("n")).first()[0] or 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(math.log2(most) + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling-roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
