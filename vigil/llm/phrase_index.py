"""A positional inverted index of the corpus, and benchmark passages found with it.

The index is a table of segments, each covering a few thousand documents: one
row per distinct term with the packed places of its occurrences, and one row
with the segment's documents. A query reads only the rows of its own terms. In
each segment it takes the places of a phrase's rarest term and intersects them
with the other terms' places, shifted by their distance, from rare to frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.words import LETTERS_DIGITS, Words, chunks, documents, stored

WINDOW = 10
#: Characters of query text sent to all executors at once; more queries take more passes.
QUERY_CHARS = 4 << 20


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    for number, table in enumerate(chunks(batches, limit=16 << 20)):
        words = Words(table["text"], LETTERS_DIGITS, lower=True)
        places = np.argsort(words.codes, kind="stable").astype(np.uint32)
        n = np.bincount(words.codes, minlength=len(words.vocabulary)).astype(np.int64)
        ends = np.concatenate(([0], np.cumsum(n)))
        # Each place is stored as its distance from the one before.
        steps = np.diff(places, prepend=np.uint32(0))
        steps[ends[:-1]] = places[ends[:-1]]
        packed = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(steps)])
        rows, none = len(n) + 1, np.zeros(len(n) + 2, np.int32)
        none[-1] = len(table)
        segment = pa.array(np.full(rows, part << 24 | number))
        yield pa.RecordBatch.from_arrays(
            [segment, pa.concat_arrays([words.vocabulary.cast(pa.string()), pa.nulls(1, pa.string())]),
             pa.concat_arrays([packed, pa.nulls(1, pa.binary())]),
             pa.ListArray.from_arrays(none, table["doc_id"].combine_chunks()),
             pa.ListArray.from_arrays(none, pa.array(words.offsets[:-1].astype(np.int64))),
             pa.ListArray.from_arrays(none, pa.array(np.diff(words.offsets).astype(np.int64)))],
            ["segment", "term", "places", "docs", "starts", "sizes"])


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index every word of every document; the table stays in the shared work folder.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    in lower case. A row with a term lists its places in the segment; the row
    without one lists the segment's documents, where they start and their words.
    """
    return stored(documents(docs, id_col, text_col).mapInArrow(_segments, (
        "segment long, term string, places binary, docs array<long>, starts array<long>, sizes array<long>")), "phrase-index")


def indexed_documents(index: DataFrame) -> DataFrame:
    """``doc_id, n_words`` of each indexed row."""
    return index.where("term is null").select(F.explode(F.arrays_zip("docs", "sizes")).alias("d")).select(
        F.col("d.docs").alias("doc_id"), F.col("d.sizes").alias("n_words"))


def _query_windows(items: pa.Table, width: int) -> dict[tuple[str, ...], list[int]]:
    """Each distinct window of words, with the rows of ``items`` that contain it."""
    words = Words(items["text"], LETTERS_DIGITS, lower=True)
    vocabulary = words.vocabulary.cast(pa.string()).to_pylist()
    found: dict[tuple[str, ...], list[int]] = {}
    for i, (a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
        spelled = [vocabulary[c] for c in words.codes[a:b]]
        for window in {tuple(spelled[k:k + width]) for k in range(max(1, len(spelled) - width + 1))} - {()}:
            found.setdefault(window, []).append(i)
    return found


def _meeting(places: list[np.ndarray], rare_first: list[int]) -> np.ndarray:
    """Where a phrase starts: places of its terms, shifted back by their position, that coincide."""
    found = places[rare_first[0]] - rare_first[0]
    for k in rare_first[1:]:
        at = np.searchsorted(places[k], found + k)
        found = found[places[k][np.minimum(at, len(places[k]) - 1)] == found + k]
        if not len(found):
            break
    return found


def _near(places: list[np.ndarray], rare_first: list[int], distance: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place around each occurrence of the rarest term that has every other term nearby in its document."""
    centre = places[rare_first[0]]
    low, high = centre.copy(), centre.copy()
    for k in rare_first[1:]:
        at = np.searchsorted(places[k], centre)
        before, after = places[k][np.maximum(at - 1, 0)], places[k][np.minimum(at, len(places[k]) - 1)]
        doc = np.searchsorted(starts, centre, "right")
        gap = [np.where(np.searchsorted(starts, x, "right") == doc, abs(x - centre), distance + 1) for x in (before, after)]
        nearest = np.where(gap[0] <= gap[1], before, after)
        ok = np.minimum(*gap) <= distance
        centre, low, high = centre[ok], np.minimum(low[ok], nearest[ok]), np.maximum(high[ok], nearest[ok])
    return low, high


def _search(queries, distance: int | None):
    def run(table: pa.Table) -> pa.Table:
        windows, item_ids = queries.value
        terms = table["term"].to_pylist()
        head = terms.index(None)
        docs, starts = table["docs"][head].values, table["starts"][head].values.to_numpy()
        place = {t: i for i, t in enumerate(terms)}
        unpacked: dict[str, np.ndarray] = {}
        packed, hits = table["places"], {}
        for window, items in windows.items():
            if any(t not in place for t in window):
                continue
            for t in window:
                if t not in unpacked:
                    unpacked[t] = np.cumsum(np.frombuffer(packed[place[t]].as_buffer(), np.uint32), dtype=np.int64)
            places = [unpacked[t] for t in window]
            rare_first = sorted(range(len(window)), key=lambda k: len(places[k]))
            if distance is None:
                low = _meeting(places, rare_first)
                high = low + len(window) - 1
            else:
                low, high = _near(places, rare_first, distance, starts)
            inside = (low >= 0) & (np.searchsorted(starts, low, "right") == np.searchsorted(starts, high, "right"))
            if inside.any():
                for i in items:
                    hits.setdefault(i, []).append((low[inside], high[inside]))
        out: list[list] = [[], [], [], []]
        for i, parts in hits.items():
            low, high = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(low, kind="stable")
            low, high = low[order], np.maximum.accumulate(high[order])
            doc = np.searchsorted(starts, low, "right") - 1
            fresh = np.concatenate(([True], (low[1:] > high[:-1] + 1) | (doc[1:] != doc[:-1])))
            first, last = np.flatnonzero(fresh), np.append(np.flatnonzero(fresh)[1:], len(low)) - 1
            out[0].append(doc[first])
            out[1].append(np.full(len(first), i))
            out[2].append(low[first] - starts[doc[first]])
            out[3].append(high[last] + 1 - starts[doc[first]])
        doc, item, start, end = (np.concatenate(x) if x else np.empty(0, np.int64) for x in out)
        return pa.table({"doc_id": docs.take(pa.array(doc)), "item_id": pa.array(item_ids, pa.string()).take(pa.array(item)),
                         "start": start, "end": end})
    return run


def passage_matches(index: DataFrame, items: DataFrame, item_col: str = "item_id", text_col: str = "text",
                    window: int = WINDOW, distance: int | None = None) -> DataFrame:
    """Find windows of each item's words in the indexed documents.

    Without ``distance`` the words must follow each other exactly. With it, the
    other words of a window may stand in any order within that many words of
    its rarest one. Returns ``doc_id, item_id (string), start, end``: runs of
    words covered by neighbouring matches. An item of fewer words than a window
    is one window; an item without words matches nothing.
    """
    spark = index.sparkSession
    items = items.select(items[item_col].cast("string").alias("item_id"), items[text_col].cast("string").alias("text"))
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        windows = _query_windows(rows, window)
        terms = spark.createDataFrame([(t,) for t in sorted({t for w in windows for t in w})], "term string")
        queries = spark.sparkContext.broadcast((windows, rows["item_id"].to_pylist()))
        wanted = index.join(F.broadcast(terms), "term", "left_semi").unionByName(index.where("term is null"))
        part = wanted.groupBy("segment").applyInArrow(_search(queries, distance), "doc_id long, item_id string, start long, end long")
        found = part if found is None else found.unionByName(part)
    return found


def covered_words(spans: Column) -> Column:
    """How many words an array of ``(start, end)`` covers, overlaps counted once."""
    step = lambda seen, s: F.struct(
        (seen["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], seen["reach"]))).alias("n"),
        F.greatest(seen["reach"], s["end"]).alias("reach"))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach"))
    return F.aggregate(F.array_sort(spans), zero, step, lambda seen: seen["n"])


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  window: int = WINDOW) -> DataFrame:
    """Per document, the words that exactly match passages of benchmark items.

    Returns ``doc_id, n_words, n_hit, items, contaminated``: words, words inside
    any matching window, and the matching items' ids as sorted strings. A null
    text has no words. Rows with a null document id never count as hit, and
    items with a null id cover words without being listed. Repeated rows of one
    id are each returned. Empty tables give no rows or no hits.
    """
    index = build_index(docs, id_col, text_col)
    hits = (passage_matches(index, benchmark, window=window).groupBy("doc_id")
            .agg(F.collect_set("item_id").alias("items"), F.collect_set(F.struct("start", "end")).alias("spans")))
    return indexed_documents(index).join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce(covered_words(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.array_sort("items"), F.array().cast("array<string>")).alias("items"),
        F.col("spans").isNotNull().alias("contaminated"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in ``documents``, with a digest of the matching items' ids."""
    found = contamination(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
