"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

Each document's set of five-word shingles gets 160 minima. Five minima each
make 32 band keys that find candidates; only the low four bits of each minimum
are kept beside them, packed 16 to a long, and bit counts over these estimate
a pair's similarity. Pairs that may reach the threshold are compared on their
full sets. At similarity 0.8 a pair shares no band once in 300,000 times, at
0.85 once in 100 million.

Large groups never become rows of pairs. Documents with equal sets are one
candidate. The members of a bucket are first estimated against its smallest
one; what is loosely similar forms a family. Where a bucket's other members
are of several families, these are estimated against each other too, so every
pair that shares a bucket is in one family or ruled out. A family's full sets
meet in one task, or in several block by block if it is large. A task compares
only documents that are not joined yet, and returns just the links that join them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.components import connected_components
from vigil.llm.words import Words, chunks, documents, lists, mix, stored

SHINGLE = 5
BANDS, ROWS, BITS = 32, 5, 4
MINIMA = BANDS * ROWS
_LONGS = MINIMA * BITS // 64
#: How far below the threshold two documents may be estimated to be of one family.
MARGIN = 0.25
#: Documents of a family or bucket that are compared in one task with each other, or with as many more.
BLOCK = 4000
#: Bits of the filter that keeps texts without a similar one out of the shuffle: at most 131,072 rows of 64.
BITMAP = 1 << 23

_RANDOM = np.random.default_rng(20)
_PLACE = _RANDOM.integers(1, 2**63, SHINGLE, np.uint64) | np.uint64(1)
_FACTOR = _RANDOM.integers(1, 2**32, (MINIMA, 1), np.uint32) | np.uint32(1)
_SHIFT = _RANDOM.integers(0, 2**32, (MINIMA, 1), np.uint32)
_ROW = _RANDOM.integers(1, 2**63, ROWS, np.uint64) | np.uint64(1)


def shingle_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's set of shingles as sorted distinct 64-bit hashes.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    words = Words(texts, lower=True)
    h, at = words.hashes(), words.offsets
    n = max(0, len(h) - SHINGLE + 1)
    whole = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        whole += h[k:k + n] * _PLACE[k]
    whole = mix(whole)
    for start, end in zip(at[:-1], at[1:]):
        if end - start >= SHINGLE:
            yield np.unique(whole[start:end - SHINGLE + 1])
        else:
            one = (h[start:end] * _PLACE[:end - start]).sum(dtype=np.uint64) + np.uint64(end - start)
            yield mix(np.array([one] if end > start else [], np.uint64))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of the 160 hash functions over the set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    return reduce(np.minimum, ((low[i:i + 4096] * _FACTOR + _SHIFT).min(axis=1) for i in range(0, len(low), 4096)))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band, nibble = np.arange(BANDS, dtype=np.uint64), np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS)
    for table in chunks(batches):
        n, one, two, keys, packed = [], [], [], [], []
        for s in shingle_hashes(table["text"]):
            n.append(len(s))
            spread = mix(s + np.uint64(1))
            one.append(s.sum(dtype=np.uint64))
            two.append(np.bitwise_xor.reduce(spread) if len(s) else np.uint64(0))
            if len(s):
                least = minima(s).astype(np.uint64)
                keys.append(mix((least.reshape(BANDS, ROWS) * _ROW).sum(axis=1, dtype=np.uint64) + band))
                packed.append(((least & np.uint64(2**BITS - 1)).reshape(_LONGS, -1) << nibble).sum(axis=1, dtype=np.uint64))
        some = np.concatenate(([0], np.cumsum(np.array(n) > 0)))
        flat = lambda rows: np.concatenate(rows).view(np.int64) if rows else np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [table["doc_id"].combine_chunks(), pa.array(n, pa.int64()), pa.array(np.array(one, np.uint64).view(np.int64)),
             pa.array(np.array(two, np.uint64).view(np.int64)), lists(flat(keys), some * BANDS), lists(flat(packed), some * _LONGS)],
            ["doc_id", "n_shingles", "sum", "xor", "bands", "bits"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in chunks(batches):
        rows = list(shingle_hashes(table["text"]))
        yield pa.RecordBatch.from_arrays(
            [table["doc_id"].combine_chunks(), table["family"].combine_chunks(), table["blocks"].combine_chunks(),
             lists(np.concatenate(rows).view(np.int64), np.cumsum([0, *map(len, rows)]))], ["doc_id", "family", "blocks", "shingles"])


def _apart(root: np.ndarray, side: np.ndarray) -> Iterator[int]:
    """Members to compare with all others until every pair is joined or compared; ``root`` changes meanwhile.

    Of two members that are not joined, one is outside the largest group. So
    the members of that group need no turn, and copies of one text take few.
    One member of each side goes first, as only members of different sides are compared.
    """
    left = np.ones(len(root), bool)
    first = int(side.argmin())
    left[first] = False
    yield first
    across = np.flatnonzero((root == root[first]) & (side != side[first]))
    if len(across):
        left[across[0]] = False
        yield int(across[0])
    while True:
        outside = np.flatnonzero(left & (root != np.bincount(root).argmax()))
        if not len(outside):
            return
        left[outside[0]] = False
        yield int(outside[0])


def _links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids, side = table["doc_id"].to_numpy(), table["side"].to_numpy()
        sets = [x.values.to_numpy() for x in table["shingles"]]
        size = np.fromiter(map(len, sets), np.int64, len(sets))
        known, code, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        holders = np.repeat(np.arange(len(sets)), size)[np.argsort(code, kind="stable")]
        begin, at = np.cumsum(uses) - uses, np.cumsum(size) - size
        root, links = np.arange(len(sets)), []
        one_block = side.min() == side.max()
        for i in _apart(root, side):
            mine = code[at[i]:at[i] + size[i]]
            common = np.zeros(len(sets), np.int64)
            for part in np.split(mine, np.flatnonzero(np.diff(np.cumsum(uses[mine]) >> 22)) + 1):
                n = uses[part]
                common += np.bincount(holders[np.arange(n.sum()) + np.repeat(begin[part] - np.cumsum(n) + n, n)], minlength=len(sets))
            linked = (100 * common >= percent * (size[i] + size - common)) & ((side != side[i]) | one_block)
            for other in np.unique(root[linked]):
                if other != root[i]:
                    links.append((ids[i], ids[np.flatnonzero(linked & (root == other))[0]]))
                    root[root == other] = root[i]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity of two sets by their packed minima.

    Minima of different shingles still agree in their low bits once in 2^bits
    times; the share of agreeing places is corrected for that.
    """
    differing = F.lit(0)
    for i in range(_LONGS):
        x = a[i].bitwiseXOR(b[i])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        differing += F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    chance = 2.0**-BITS
    return (1 - differing / MINIMA - chance) / (1 - chance)


def _across(percent: int):
    """Links between similar members of a bucket that are of different families, as few as join these."""
    def run(table: pa.Table) -> pa.Table:
        ids, side = table["first"].to_numpy(), table["side"].to_numpy()
        bits = table["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, _LONGS)
        _, root, size = np.unique(table["family"].to_numpy(), return_inverse=True, return_counts=True)
        chance, links = 2.0**-BITS, []
        most = (1 - chance) * (1 - percent / 100 + MARGIN) * MINIMA  # differing minima
        for i in np.flatnonzero(root != size.argmax()):
            others = np.flatnonzero((root != root[i]) & ((side != side[i]) | (side.min() == side.max())))
            x = bits[others] ^ bits[i]
            x |= x >> np.uint64(1)
            x |= x >> np.uint64(2)
            similar = others[np.bitwise_count(x & np.uint64(0x1111111111111111)).sum(axis=1) <= most]
            for j in similar:
                if root[j] != root[i]:
                    links.append((ids[i], ids[j]))
                    root[root == root[j]] = root[i]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _meetings(rows: DataFrame, node: str) -> DataFrame:
    """Deal each group's rows to its ``blocks``, so that any two meet in some pair of blocks ``one, two``."""
    own = F.pmod(F.xxhash64(node), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return rows.select("*", own.alias("side"), other.alias("other")).select(
        "*", F.least("side", "other").alias("one"), F.greatest("side", "other").alias("two")).drop("blocks", "other")


def _families(buckets: DataFrame, bits: DataFrame, percent: int) -> DataFrame:
    """Families ``(node, component)`` that hold every loosely similar pair of any bucket ``(key, first, head, n)``."""
    near = estimated_similarity(F.col("x"), F.col("y")) >= percent / 100 - MARGIN
    loose = (buckets.where("first <> head").select(F.col("head").alias("a"), F.col("first").alias("b")).distinct()
             .join(bits.toDF("a", "x"), "a").join(bits.toDF("b", "y"), "b").where(near).select("a", "b"))
    families = connected_components(loose)
    # The smallest member has been compared with all others; these may still be similar to each other.
    rest = stored(buckets.where("first <> head and n > 2").join(families, F.col("first") == F.col("node"), "left").select(
        "key", "first", F.coalesce("component", "first").alias("family")), "rest")
    mixed = rest.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.min("family").alias("low"), F.max("family").alias("high"))
    unsettled = rest.join(mixed.where("low < high").select("key", "blocks"), "key").join(bits, "first")
    links = stored(_meetings(unsettled, "first").groupBy("key", "one", "two").applyInArrow(_across(percent), "a long, b long"), "across")
    return families if links.isEmpty() else connected_components(families.toDF("a", "b").unionByName(links))


def _likely(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is in ``ids``, and few others, without a shuffle of the texts.

    The ids set bits in a bitmap of fixed size, which every executor gets. With
    very many ids it lets more rows through; the join that follows is exact.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(BITMAP))
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    words = ids.select(slot.alias("slot")).select(F.floor(F.col("slot") / 64).alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    marked = docs.withColumn("slot", slot).withColumn("word", F.floor(F.col("slot") / 64)).join(F.broadcast(words), "word")
    return marked.where(F.col("bits").bitwiseAND(bit) != 0).select(*docs.columns)


def _confirmed(families: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` within families ``(node, component)`` that connect all pairs whose full sets reach the threshold."""
    blocks = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = families.join(blocks, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("family"), "blocks")
    sets = _likely(docs, members).join(members, "doc_id").select("doc_id", "text", "family", "blocks").mapInArrow(
        _sets, "doc_id long, family long, blocks long, shingles array<long>")
    return _meetings(sets, "doc_id").groupBy("family", "one", "two").applyInArrow(_links(percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          percent: int = 80) -> DataFrame:
    """Group documents linked by a shingle-set similarity of at least ``percent`` / 100.

    Returns ``doc_id, n_shingles, component_id, kept`` per row: the size of the
    document's set, the smallest id reachable over links, and whether that is
    the document itself. Texts are compared in lower case (A-Z), split at blanks.

    A null or blank text has an empty set and links to nothing. Rows with a
    null id are returned with a null component and kept. Repeated rows of one
    id are one document and are all returned. An empty table gives no rows.
    """
    docs = documents(docs, id_col, text_col)
    signed = stored(docs.mapInArrow(_signatures, "doc_id long, n_shingles long, sum long, xor long, "
                                                 "bands array<long>, bits array<long>"), "signatures")
    equal = ["n_shingles", "sum", "xor"]
    classes = stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*equal).agg(
        F.min("doc_id").alias("first"), F.first("bands").alias("bands"), F.first("bits").alias("bits")), "classes")

    keys = classes.select("first", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("first").alias("head"), F.count("*").alias("n")).where("n > 1")
    buckets = stored(keys.join(shared, "key"), "buckets")
    groups = connected_components(_confirmed(_families(buckets, classes.select("first", "bits"), percent), docs, percent))

    classes = classes.select(*equal, "first").join(groups, F.col("first") == F.col("node"), "left")
    found = classes.select(*equal, F.coalesce("component", "first").alias("component_id"))
    return (signed.select("doc_id", *equal).join(found, equal, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` at a similarity of 0.85."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), percent=85)
