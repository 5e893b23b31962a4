"""Remove runs of lines that occur earlier in the corpus, with a suffix array over line ids.

A document is a sequence of line ids. Prefix doubling sorts the suffixes by
their first line, then their first two, four and so on: a suffix's next rank
comes from its own rank and that of the suffix as many lines further on. Suffixes
that share a longest common prefix of some depth are neighbours in this order
and have equal ranks at that depth; such an interval is a repeated run.

The depths that matter are known beforehand: those of the shortest runs with
``min_words`` words that start or end at some line. Together they cover every
line of a longer repeated run: what follows a line in it holds enough words, or
what leads up to it does, or the shortest run at its start reaches over the
line. So doubling ends there, and lines that occur only once leave after the
first step. Ranks are taken from a distributed sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.words import NOT_BLANK, Words, chunks, documents, stored, text_bytes
from vigil.operators.ordering import with_positions
from vigil.session import ship_package

MIN_WORDS = 6
_NOT_NEWLINE = np.arange(256) != 0x0A


def _lines(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches):
            lines = Words(table["text"], _NOT_NEWLINE)
            # Words per line: starts of words among the line's bytes.
            word = NOT_BLANK[lines.letters]
            fresh = word.copy()
            fresh[1:] &= ~word[:-1]
            fresh[lines.ends[:-1]] = word[lines.ends[:-1]]
            words = np.concatenate(([0], np.cumsum(fresh)))[lines.ends]
            text = np.repeat(np.arange(len(table)), np.diff(lines.offsets))
            here = np.arange(len(text))
            depth = np.searchsorted(words, words[:-1] + min_words) - here
            depth[here + depth > lines.offsets[text + 1]] = 0  # the text ends before the run is long enough
            # The shortest runs that end at a line: those with one start have all depths from ``depth`` to ``longest``.
            start = np.searchsorted(words, words[1:] - min_words, "right") - 1
            whole = start >= lines.offsets[text]
            longest = depth.copy()
            np.maximum.at(longest, start[whole], (here + 1 - start)[whole])
            yield pa.RecordBatch.from_arrays(
                [table["doc_id"].combine_chunks().take(pa.array(text)), pa.array(here - lines.offsets[text]),
                 pa.array(lines.hashes().view(np.int64)), pa.array(depth.astype(np.int64)), pa.array(longest.astype(np.int64))],
                ["doc_id", "line", "id", "depth", "longest"])
    return run


def _ranked(suffixes: DataFrame, key: list[str]) -> DataFrame:
    """Replace ``key`` by its place in sorted order, and drop suffixes whose key occurs once."""
    shared = suffixes.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    ranks = with_positions(shared, [F.col(c) for c in key], "next")
    return stored(suffixes.join(ranks, key).drop(*key).withColumnRenamed("next", "rank"), "suffixes")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Later copies of repeated runs, as ``doc_id, line, depth``: first line and number of lines.

    ``docs`` has ``doc_id`` and ``text``. Runs overlap where a longer run repeats.
    """
    lines = stored(docs.where("doc_id is not null").mapInArrow(_lines(min_words), "doc_id long, line long, id long, depth long, longest long"), "lines")
    suffixes, width, found = _ranked(lines, ["id"]), 1, None
    while True:
        # Runs of ``depth`` lines, from two overlapping runs of ``width``.
        second = suffixes.select("doc_id", F.col("line").alias("at"), F.col("rank").alias("rank2"))
        depths = F.sequence(F.greatest("depth", F.lit(width)), F.least("longest", F.lit(2 * width - 1)))
        ready = (suffixes.where((F.col("longest") >= width) & (F.col("depth") < 2 * width)).withColumn("depth", F.explode(depths))
                 .withColumn("at", F.col("line") + F.col("depth") - width))
        interval = ready if width == 1 else ready.join(second, ["doc_id", "at"])
        key = ["rank", "depth"] if width == 1 else ["rank", "rank2", "depth"]
        first = interval.groupBy(*key).agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")).where("n > 1")
        later = interval.join(first, key).where(F.struct("doc_id", "line") > F.col("first")).select("doc_id", "line", "depth")
        found = later if found is None else found.unionByName(later)
        further = suffixes.where(F.col("longest") >= 2 * width)
        if further.isEmpty():
            return found
        pairs = suffixes.withColumn("at", F.col("line") + width).join(second, ["doc_id", "at"]).drop("at")
        suffixes, width = _ranked(pairs, ["rank", "rank2"]), 2 * width


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in chunks(batches):
        lines = Words(table["text"], _NOT_NEWLINE)
        data, at = text_bytes(table["text"])
        inside = _NOT_NEWLINE[data]
        fresh = inside.copy()
        fresh[1:] &= ~inside[:-1]
        fresh[at[:-1][at[:-1] < len(data)]] = inside[at[:-1][at[:-1] < len(data)]]
        starts = np.append(np.flatnonzero(fresh), len(data))
        texts, counts = table["text"].to_pylist(), []
        for i, runs in enumerate(table["runs"]):
            a, b = lines.offsets[i], lines.offsets[i + 1]
            gone = np.zeros(b - a + 1, np.int64)
            if runs.is_valid and len(runs):
                runs = runs.values.to_numpy()
                np.add.at(gone, runs >> 32, 1)
                np.add.at(gone, runs & 0xFFFFFFFF, -1)
            gone = np.cumsum(gone)[:-1] > 0
            counts.append((b - a, gone.sum()))
            if gone.any():  # a line goes with the line ends after it
                ends = np.minimum(starts[a + 1:b + 1], at[i + 1])
                texts[i] = b"".join([data[s:e].tobytes() for s, e, g in zip(starts[a:b], ends, gone) if not g]).decode("utf-8", "surrogatepass")
        n = np.array(counts, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [table["row"].combine_chunks(), pa.array(texts, pa.string()), pa.array(n[:, 0]), pa.array(n[:, 1])],
            ["row", "text", "n_lines", "n_removed"])


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_words: int = MIN_WORDS) -> DataFrame:
    """Delete later copies of every run of lines of at least ``min_words`` words.

    A line goes if some run of whole lines around it occurs earlier: in a
    document with a smaller id, or further up in the same one. All runs are
    judged on the input. Returns ``row`` (the input row as a struct), ``text``
    (what is left), ``n_lines`` (not empty) and ``n_removed``.

    Null and empty texts have no lines and stay as they are; empty lines are
    not compared. Rows with a null id keep their text and are compared with
    nothing. Repeated rows of one id are one document. An empty table gives no
    rows.
    """
    ship_package(docs.sparkSession)
    runs = repeated_runs(documents(docs, id_col, text_col), min_words).groupBy("doc_id").agg(
        F.collect_list(F.shiftleft("line", 32).bitwiseOR(F.col("line") + F.col("depth"))).alias("runs"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[id_col].cast("long").alias("id"),
                       docs[text_col].cast("string").alias("text"))
    schema = rows.select("row", "text", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_removed")).schema
    return rows.join(runs, F.col("id") == F.col("doc_id"), "left").select("row", "text", "runs").mapInArrow(_without, schema)


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without the line runs that occur earlier."""
    cleaned = remove_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("row.doc_id", "n_lines", "n_removed", "text")
