"""Language identification with a bit-sliced Bloom filter of byte n-grams.

All languages share one array of slots; a slot is a bitmask with one bit per
language. The conjunction of an n-gram's slots is the set of languages that
contain it. A text's language is the one whose filter holds the largest share
of its n-grams, after the share expected from false positives is taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.words import LETTERS_DIGITS, Words, chunks, documents, mix
from vigil.session import ship_package

SIZES = (3, 4, 5)
SLOTS, HASHES = 1 << 20, 3
#: An n-gram belongs to a language if it makes up at least this share of the
#: language's n-grams, so a language has at most 1 / MIN_SHARE of them, ...
MIN_SHARE = 1e-5
#: ... and if it is no rarer than this fraction of its share in any other language.
MIN_RATIO = 0.2
UNKNOWN = "und"


@dataclass
class LanguageFilters:
    """The fitted filters: one column of 64 language bits per started 64 languages."""

    languages: list[str]
    slots: np.ndarray
    false_positives: np.ndarray


def word_grams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of every word, blanks around it included, and the word of each."""
    lower = pc.utf8_lower(vocabulary.cast(pa.string()))
    data = np.frombuffer(b" " + b" ".join(x.encode("utf-8", "surrogatepass") for x in lower.to_pylist()) + b" ", np.uint8)
    word = np.cumsum(data == 0x20) - 1
    hashes, owners = [], []
    for n in SIZES:
        size = max(0, len(data) - n + 1)
        whole = np.zeros(size, np.uint64)
        for k in range(n):
            whole = whole << np.uint64(8) | data[k:k + size]
        # A gram may start at the blank before its word and end at the one after it, not further.
        inside = word[n - 1:n - 1 + size] - word[:size] - (data[n - 1:n - 1 + size] == 0x20) <= 0
        hashes.append(mix(whole[inside] + np.uint64(n << 56)))
        owners.append(word[:size][inside])
    return np.concatenate(hashes), np.concatenate(owners)


def _slots(hashes: np.ndarray) -> np.ndarray:
    """The places of each n-gram in the filter, one row per hash function."""
    step = hashes >> np.uint64(32) | np.uint64(1)
    return np.stack([(hashes + np.uint64(k) * step) % np.uint64(SLOTS) for k in range(HASHES)]).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in chunks(batches):
        words = Words(table["text"], LETTERS_DIGITS)
        if not len(words.codes):
            continue
        grams, owner = word_grams(words.vocabulary)
        label = table["label"].combine_chunks().dictionary_encode()
        text_label = np.repeat(label.indices.to_numpy(zero_copy_only=False), np.diff(words.offsets))
        for k, language in enumerate(label.dictionary.to_pylist()):
            uses = np.bincount(words.codes[text_label == k], minlength=len(words.vocabulary))[owner]
            found, at = np.unique(grams[uses > 0], return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(found), pa.string()), pa.array(found.view(np.int64)),
                 pa.array(np.bincount(at, uses[uses > 0], len(found)).astype(np.int64))], ["label", "gram", "n"])


def fit_language_filters(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageFilters:
    """Fit the filters on every row of ``labelled`` that has a language.

    N-grams are counted over all texts on the cluster. Only those common enough
    in a language come to the driver, at most 1 / MIN_SHARE per language.
    Without any labelled text no language is known.
    """
    ship_package(labelled.sparkSession)
    texts = labelled.where(labelled[lang_col].isNotNull()).select(
        labelled[text_col].cast("string").alias("text"), labelled[lang_col].cast("string").alias("label"))
    counts = texts.mapInArrow(_count, "label string, gram long, n long").groupBy("label", "gram").agg(F.sum("n").alias("n"))
    counts = counts.persist()
    totals = counts.groupBy("label").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(totals), "label").select("gram", "label", (F.col("n") / F.col("total")).alias("share"))
    common = (shares.where(F.col("share") >= MIN_SHARE).groupBy("gram")
              .agg(F.collect_list(F.struct("label", "share")).alias("all"), F.max("share").alias("most"))
              .select("gram", F.transform(F.filter("all", lambda x: x["share"] >= MIN_RATIO * F.col("most")), lambda x: x["label"]).alias("labels")))
    languages = [r.label for r in totals.orderBy(F.desc("total"), "label").collect()]
    rows = common.select("gram", F.explode("labels").alias("label")).toArrow()
    counts.unpersist()

    slots = np.zeros((SLOTS, 1 + len(languages) // 64), np.uint64)
    grams, labels = rows["gram"].to_numpy().view(np.uint64), rows["label"].to_numpy()
    for k, language in enumerate(languages):
        slots[_slots(grams[labels == language]).ravel(), k // 64] |= np.uint64(1) << np.uint64(k % 64)
    filled = [np.mean(slots[:, k // 64] >> np.uint64(k % 64) & np.uint64(1)) for k in range(len(languages))]
    return LanguageFilters(languages, slots, np.array(filled) ** HASHES)


def _decide(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: LanguageFilters = model.value
        names = pa.array([*filters.languages, UNKNOWN], pa.string())
        for table in chunks(batches):
            words = Words(table["text"], LETTERS_DIGITS)
            grams, owner = word_grams(words.vocabulary)
            places = _slots(grams)
            having = filters.slots[places[0]]
            for more in places[1:]:
                having &= filters.slots[more]

            def per_text(of_word: np.ndarray) -> np.ndarray:
                total = np.concatenate(([0], np.cumsum(of_word[words.codes])))
                return total[words.offsets[1:]] - total[words.offsets[:-1]]

            size = max(1, len(words.vocabulary))
            n = np.maximum(1, per_text(np.bincount(owner, minlength=size)))
            shares = np.zeros((len(filters.languages), len(table)))
            for k, wrong in enumerate(filters.false_positives):
                bit = having[:, k // 64] >> np.uint64(k % 64) & np.uint64(1)
                shares[k] = np.clip((per_text(np.bincount(owner, bit, size)) / n - wrong) / (1 - wrong), 0, 1)
            letters = np.zeros(size, np.int64)
            letters[:len(words.vocabulary)] = pc.match_substring_regex(words.vocabulary.cast(pa.string()), r"\p{L}").to_numpy(zero_copy_only=False)
            known = (per_text(letters) > 0) & (len(filters.languages) > 0)
            best = shares.argmax(axis=0) if len(shares) else np.zeros(len(table), np.int64)
            score = shares.max(axis=0, initial=0) / np.maximum(shares.sum(axis=0), 1e-9)
            yield pa.RecordBatch.from_arrays(
                [table["doc_id"].combine_chunks(), names.take(pa.array(np.where(known, best, len(names) - 1))),
                 pa.array(np.where(known, np.minimum(score, 1), 0.0))], ["doc_id", "lang_pred", "score"])
    return run


def predict_languages(docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` of every text, from its words alone.

    The score is the winner's part of all languages' corrected shares, 0 to 1.
    A text that is null or has no letter is ``und`` with score 0; so is every
    text if no language was learned. A text none of whose n-grams is known gets
    the language with most training text, with score 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(filters)
    return documents(docs, id_col, text_col).mapInArrow(_decide(model), "doc_id long, lang_pred string, score double")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all ``documents``, learned from the three quarters of them that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    filters = fit_language_filters(docs.where(~held_out))
    return predict_languages(docs, filters).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
