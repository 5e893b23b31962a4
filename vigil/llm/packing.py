"""Pack tokenized documents into fixed-length training sequences by best fit.

Where a piece goes depends only on its length, and there are at most
``capacity`` lengths. So the packing is planned on the counts per length, a
table whose size does not grow with the corpus: a plan row places a whole run
of equally long pieces at once. The pieces then find their sequence by a join
on length and ordinal.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.words import Words, chunks, documents, stored
from vigil.session import shuffle_partitions

CAPACITY = 2048
#: The id that ends every document.
END_ID = 0
#: Words handed to the tokenizer at once; its results are far larger than the ids taken from them.
WORDS_AT_ONCE, WORDS_A_LINE = 8192, 256
#: Stands between the words of a line.
MARK = "~"


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length into as few sequences as possible.

    Pieces above a third of the capacity fit at most twice into a sequence:
    from the longest down, each is paired with the longest other one that still
    fits. Shorter pieces, longest first, go where they leave the least room.

    A row ``(length, first, end, sequence, each, offset)`` puts the pieces with
    ordinals ``first`` to ``end - 1`` of that length into sequences from number
    ``sequence`` on, ``each`` side by side per sequence, starting at ``offset``.
    """
    left = {n: c for n, c in counts.items() if c}
    used = dict.fromkeys(left, 0)
    plan, opened = [], 0
    rooms: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by free room: first sequence, how many

    def place(length: int, n: int, sequence: int, each: int, offset: int) -> None:
        plan.append((length, used[length], used[length] + n, sequence, each, offset))
        used[length] += n
        left[length] -= n

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for length in large:
        for other in large:
            if other > length or other + length > capacity or not left[length]:
                continue
            n = left[length] // 2 if other == length else min(left[length], left[other])
            if n:
                place(length, n, opened, 1, 0)
                place(other, n, opened, 1, length)
                rooms[capacity - length - other].append((opened, n))
                opened += n
        if n := left[length]:
            place(length, n, opened, 1, 0)
            rooms[capacity - length].append((opened, n))
            opened += n
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        room = length
        while left[length]:
            while room <= capacity and not rooms[room]:
                room += 1
            if room > capacity:
                n = -(-left[length] // (capacity // length))
                rooms[capacity].append((opened, n))
                opened, room = opened + n, capacity
            sequence, n = rooms[room].pop()
            each = room // length
            full = min(n, left[length] // each)
            if full:
                place(length, full * each, sequence, each, capacity - room)
                rooms[room - each * length].append((sequence, full))
            if full < n:
                rest = left[length]
                if rest:  # fewer than ``each`` pieces remain: they share one sequence
                    place(length, rest, sequence + full, rest, capacity - room)
                    rooms[room - rest * length].append((sequence + full, 1))
                    full += 1
                if full < n:
                    rooms[room].append((sequence + full, n - full))
    return plan


def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


def _word_ids(tokenizer, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in a row, and how many each word has.

    Words go to the tokenizer as lines of many, with a mark between them that
    has one id. If a word of a line holds that id itself, the line's words are
    encoded one by one.
    """
    encode = lambda texts: [np.array(e.ids, np.int64) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    mark = encode([MARK])[0]
    flat, sizes = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for at in range(0, len(vocabulary), WORDS_AT_ONCE):
        spelled = [w.decode("utf-8", "surrogatepass") for w in vocabulary.slice(at, WORDS_AT_ONCE).to_pylist()]
        lines = [spelled[i:i + WORDS_A_LINE] for i in range(0, len(spelled), WORDS_A_LINE)]
        for line, ids in zip(lines, encode([f" {MARK} ".join(line) for line in lines])):
            between = np.flatnonzero(ids == mark[0]) if len(mark) == 1 else np.empty(0, np.int64)
            if len(mark) == 1 and len(between) == len(line) - 1:
                sizes.append(np.diff(between, prepend=-1, append=len(ids)) - 1)
                flat.append(np.delete(ids, between))
            else:
                each = encode(line)
                sizes.append(np.fromiter(map(len, each), np.int64, len(each)))
                flat.extend(each)
    return np.concatenate(flat).astype(np.uint32), np.concatenate(sizes)


def _pieces(path: str, capacity: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        for table in chunks(batches, limit=16 << 20):
            # This tokenizer never joins text across white space, so each distinct word is encoded once.
            words = Words(table["text"])
            flat, size = _word_ids(tokenizer, words.vocabulary)
            begin = np.cumsum(size) - size
            rows, kept = [], []
            for doc, a, b in zip(table["doc_id"].to_pylist(), words.offsets[:-1], words.offsets[1:]):
                codes = words.codes[a:b]
                n = size[codes]
                total = int(n.sum())
                ids = np.full(total + 1, END_ID, np.uint32)
                ids[:-1] = flat[np.arange(total) + np.repeat(begin[codes] - np.cumsum(n) + n, n)]
                for k, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((doc, k, start, len(part), zlib.crc32(part.astype("<u4"))))
                    if with_ids:
                        kept.append(part.astype(np.int32))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(kept, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)
    return run


def packed_sequences(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` ids.

    ``tokenizer`` is the path, on every executor, of a `tokenizers` file whose
    pre-tokenizer splits at white space. Each document ends with id 0. Only
    documents longer than a sequence are cut. Returns one row per piece:
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` and, if
    asked for, the piece's ``ids``; offsets in a sequence have no gaps.

    A null or blank text is the closing id alone. Rows with a null id and
    repeated rows are packed like any other. An empty table gives no rows.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    pieces = stored(documents(docs, id_col, text_col).mapInArrow(_pieces(tokenizer, capacity, with_ids), schema), "pieces")
    # Ordinals within a length: numbered inside hashed parts, so that a frequent length is spread, then shifted.
    parts = shuffle_partitions(docs.sparkSession)
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = pieces.withColumn("row", F.row_number().over(within) - 1).join(shifts, ["length", "part"])

    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = docs.sparkSession.createDataFrame(
        packing_plan(counts, capacity), "length long, first long, end long, sequence long, each long, at long")
    place = F.col("shift") + F.col("row")
    placed = numbered.join(F.broadcast(plan), (numbered["length"] == plan["length"]) & (place >= F.col("first")) & (place < F.col("end")))
    nth = place - F.col("first")
    return placed.select(
        "doc_id", "piece", "start", numbered["length"], "ids_crc32",
        (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("at") + nth % F.col("each") * numbered["length"]).alias("offset"), *["ids"] * with_ids)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 ids; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packed_sequences(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, "word_bpe_49k.json"))
