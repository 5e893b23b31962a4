"""Words of whole texts as numpy arrays, one Arrow batch at a time.

Python tasks get their documents as Arrow batches. Splitting texts word by
word in Python would dominate every job, so a batch's bytes are classified in
one pass and the words are dictionary-encoded: later steps work on integer
codes and touch each distinct word once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from vigil.session import ship_package, work_path

#: Bytes of text handled at once; a longer document is handled alone.
CHUNK_BYTES = 8 << 20

_BYTES = np.arange(256)
#: Bytes of words that end at blanks and control white space.
NOT_BLANK = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Bytes of words made of ASCII letters, digits and any non-ASCII character.
LETTERS_DIGITS = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) \
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)


class Words:
    """The words of several texts: ``codes[offsets[i]:offsets[i + 1]]`` are those of text i.

    ``word_bytes`` tells which bytes belong to words: a table over all byte
    values, or a function of the texts' bytes. A code is an index into
    ``vocabulary``. ``letters`` holds the words' bytes without gaps, word w at
    ``ends[w]:ends[w + 1]``; in the texts it starts at byte ``starts[w]``.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray | Callable[[np.ndarray], np.ndarray] = NOT_BLANK, lower: bool = False):
        data, at = text_bytes(texts)
        inside = word_bytes(data) if callable(word_bytes) else word_bytes[data]
        before = np.empty_like(inside)
        before[:1], before[1:] = False, inside[:-1]
        before[at[:-1][at[:-1] < len(data)]] = False  # a text's first byte continues no word
        self.starts = starts = np.flatnonzero(inside & ~before)
        self.letters = (_LOWER[data] if lower else data)[inside]
        # Bytes of words up to each start give the words' places among the letters.
        lengths = np.diff(np.append(np.cumsum(inside, dtype=np.int64)[starts] - 1, len(self.letters)))
        self.offsets = np.searchsorted(starts, at)
        self.ends = np.concatenate(([0], np.cumsum(lengths)))
        words = pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(self.ends.astype(np.int32)), pa.py_buffer(self.letters)])
        coded = words.dictionary_encode()
        self.codes = coded.indices.to_numpy(zero_copy_only=False)
        self.vocabulary = coded.dictionary

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        of = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in self.vocabulary.to_pylist()),
                         np.uint64, len(self.vocabulary))
        return of[self.codes]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and the last one ends."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(at) == 0 or texts.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[at[0]:at[-1]], at - at[0]


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.Table]:
    """Regroup batches into tables of about ``limit`` bytes of text, never splitting a row."""
    held, size = [], 0
    for batch in batches:
        lengths = np.diff(text_bytes(batch.column(text))[1])
        start = 0
        for i, n in enumerate(lengths):
            if size and size + n > limit:
                if i > start:
                    held.append(batch.slice(start, i - start))
                yield pa.Table.from_batches(held)
                held, size, start = [], 0, i
            size += int(n)
        if start < batch.num_rows:
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def lists(values: np.ndarray, offsets: np.ndarray | list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.asarray(offsets, np.int32)), pa.array(values))


def documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, under fixed names."""
    ship_package(docs.sparkSession)
    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared work folder and read it back.

    This cuts the lineage: a lost executor never makes the steps before run again.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
