"""Exact removal of passages that occur earlier in the corpus, by super-k-mer partitioning.

A window is 20 consecutive words. Each window's minimiser is the least hash of
its four-word runs, so neighbouring windows mostly share one. Consecutive
windows with the same minimiser travel together as one packed string to the
bucket of that minimiser, where all occurrences of any window must meet. A
bucket sorts its windows, and all but the first occurrence are marked.

A passage copied into very many documents would send the same string to one
bucket again and again. Each map chunk therefore packs equal strings once and
sends only the places of the further copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.words import Words, chunks, documents, lists, mix

WINDOW = 20
SEED_WORDS = 4
#: Characters of text per bucket. Buckets grow in number with the corpus, not in size.
BUCKET_CHARS = 8 << 20


def sliding(x: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` of every ``width`` neighbours, from joins of doubled widths."""
    done = 1
    out = x
    while done < width:
        step = min(done, width - done)
        out = join(out[:len(out) - step], out[step:])
        done += step
    return out


def _chain(x: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` values, which depends on their order."""
    out = np.zeros(max(0, len(x) - width + 1), np.uint64)
    for k in range(width):
        out = mix(out + x[k:k + len(out)] + np.uint64(0x9E3779B97F4A7C15))
    return out


def super_k_mers(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share a minimiser: text number, first word, number of windows, minimiser."""
    at, n = words.offsets, len(words.codes)
    if n < WINDOW:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    least = sliding(_chain(words.hashes(), SEED_WORDS), WINDOW - SEED_WORDS + 1, np.minimum)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[:len(least)]
    valid = np.arange(len(least)) + WINDOW <= at[text + 1]
    fresh = valid.copy()
    fresh[1:] &= ~valid[:-1] | (text[1:] != text[:-1]) | (least[1:] != least[:-1])
    starts = np.flatnonzero(fresh)
    run = np.cumsum(fresh)[valid] - 1
    return text[starts], starts, np.bincount(run, minlength=len(starts)), least[starts]


def _pack(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches):
            table = table.filter(table["doc_id"].is_valid()).sort_by("doc_id")
            words = Words(table["text"])
            text, first, windows, least = super_k_mers(words)
            if not len(text):
                continue
            doc = table["doc_id"].to_numpy()[text]
            start = first - words.offsets[text]
            # The words between single blanks, so that a run of words is one slice.
            blanks = words.ends + np.arange(len(words.ends))
            line = np.full(blanks[-1], 0x20, np.uint8)
            line[np.arange(len(words.letters)) + np.repeat(np.arange(len(words.codes)), np.diff(words.ends))] = words.letters
            line, begin, end = line.tobytes(), blanks[first], blanks[first + windows + WINDOW - 1] - 1
            bucket = (mix(least) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
            rows = []
            for rows_of in np.split(order, cuts[1:]):
                number: dict[bytes, int] = {}
                which = [number.setdefault(line[a:b], len(number)) for a, b in zip(begin[rows_of], end[rows_of])]
                packed = b"\n".join(number)
                rows.append((int(bucket[rows_of[0]]), len(packed), pa.compress(packed, "zstd", asbytes=True),
                             which, doc[rows_of], start[rows_of], windows[rows_of]))
            sizes = np.cumsum([0, *(len(r[3]) for r in rows)])
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows]), pa.array([r[2] for r in rows], pa.binary()),
                 *(lists(np.concatenate([r[i] for r in rows]).astype(np.int64), sizes) for i in (3, 4, 5, 6))],
                ["bucket", "bytes", "packed", "string", "doc", "start", "windows"])
    return run


def first_windows(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For windows starting at ``at`` in ``codes``: the number of the first one with the same words."""
    keys = _chain(mix(codes.astype(np.uint64)), WINDOW)[at]
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    a, b = at[order][1:][same], at[order][:-1][same]
    first = np.arange(len(at))
    if all(np.array_equal(codes[a + k], codes[b + k]) for k in range(WINDOW)):
        fresh = np.concatenate((np.ones(min(1, len(at)), bool), ~same))
        first[order] = order[fresh][np.cumsum(fresh) - 1]
        return first
    # Two different windows have the same hash: compare the words themselves.
    seen: dict[bytes, int] = {}
    for i, s in enumerate(at):
        first[i] = seen.setdefault(codes[s:s + WINDOW].tobytes(), i)
    return first


def _mark(table: pa.Table) -> pa.Table:
    """The spans of words, one row each, that windows with an earlier occurrence cover."""
    strings: list[bytes] = []
    which = []
    for size, packed, string in zip(table["bytes"].to_pylist(), table["packed"], table["string"]):
        which.append(string.values.to_numpy() + len(strings))
        strings += pa.decompress(packed.as_buffer(), size, "zstd", asbytes=True).split(b"\n")
    which = np.concatenate(which)
    doc, start, windows = (np.concatenate([x.values.to_numpy() for x in table[c]]) for c in ("doc", "start", "windows"))
    # Copies in corpus order; the first copy of each string stands for it.
    order = np.lexsort((start, doc))
    which, doc, start, windows = which[order], doc[order], start[order], windows[order]
    named, head = np.unique(which, return_index=True)
    back = np.empty(len(strings), np.int64)
    back[named] = head
    again = (doc != doc[back[which]]) | (start != start[back[which]])
    head = np.sort(head)
    words = Words(pa.array([strings[i].decode("utf-8", "surrogatepass") for i in which[head]], pa.large_string()))
    n = windows[head]
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    of = np.repeat(np.arange(len(head)), n)
    first = first_windows(words.codes, words.offsets[of] + within)
    # A repeated row of one document has the same windows at the same places: these are no later copies.
    later = (doc[head[of]] != doc[head[of[first]]]) | (start[head[of]] + within != (start[head[of]] + within)[first])
    # Neighbouring marked windows of one string are one span.
    fresh = later & np.concatenate(([True], ~later[:-1] | (of[1:] != of[:-1])))
    size = np.bincount(np.cumsum(fresh)[later] - 1, minlength=fresh.sum())
    one, at = head[of[fresh]], within[fresh]
    docs = np.concatenate((doc[one], doc[again]))
    begin = np.concatenate((start[one] + at, start[again]))
    count = np.concatenate((size, windows[again]))
    return pa.table({"doc": docs, "span": begin << 32 | begin + count + WINDOW - 1})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans ``(doc, span)`` of words to remove; a span is ``first word << 32 | end``."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    packed = docs.mapInArrow(_pack(math.ceil(chars / BUCKET_CHARS) or 1), (
        "bucket long, bytes long, packed binary, string array<long>, doc array<long>, start array<long>, windows array<long>"))
    return packed.groupBy("bucket").applyInArrow(_mark, "doc long, span long")


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in chunks(batches):
        words = Words(table["text"])
        gone = np.zeros(len(words.codes) + 1, np.int64)
        for i, spans in enumerate(table["spans"]):
            if spans.is_valid and len(spans):
                spans = spans.values.to_numpy()
                np.add.at(gone, words.offsets[i] + (spans >> 32), 1)
                np.add.at(gone, words.offsets[i] + (spans & 0xFFFFFFFF), -1)
        stays = np.cumsum(gone)[:-1] == 0
        vocabulary = words.vocabulary.to_pylist()
        texts, sizes = [], np.diff(words.offsets)
        for a, b in zip(words.offsets[:-1], words.offsets[1:]):
            texts.append(b" ".join([vocabulary[c] for c in words.codes[a:b][stays[a:b]]]))
        total = np.concatenate(([0], np.cumsum(~stays)))
        yield pa.RecordBatch.from_arrays(
            [table["doc_id"].combine_chunks(), pa.array(sizes.astype(np.int64)),
             pa.array(total[words.offsets[1:]] - total[words.offsets[:-1]]),
             pa.array([x.decode("utf-8", "surrogatepass") for x in texts], pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a 20-word window that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or earlier in the same
    document. All windows are judged on the input, not on what is left.
    Returns ``doc_id, n_words, n_removed, text``; ``text`` holds the words that
    stay, joined by single blanks. Words are split at blanks and compared as they are.

    A null text counts as empty. Rows with a null id keep all their words and
    are compared with nothing. Repeated rows of one id are one document. An
    empty table gives no rows.
    """
    docs = documents(docs, id_col, text_col)
    spans = repeated_spans(docs).groupBy("doc").agg(F.collect_list("span").alias("spans"))
    return docs.join(spans, F.col("doc_id") == F.col("doc"), "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, n_words long, n_removed long, text string")


def repeated_passage_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of ``documents``: its words, the words removed as repeats, and a digest of the rest."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
