"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before kept. ``run`` writes each
stage's result to the shared work folder and reads it back, so a lost executor
costs at most the current stage. Rows without an id, repeated rows, empty tables
and further columns are fine in every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.line_runs import remove_repeated_lines
from vigil.llm.near_duplicates import near_duplicate_groups
from vigil.llm.packing import packed_sequences
from vigil.llm.phrase_index import contamination
from vigil.llm.quality import quality_rules
from vigil.llm.words import stored


def _identified(docs: DataFrame) -> DataFrame:
    """Give documents without an id one made from their text, above all usual ids; ``_given`` keeps the real one."""
    made = F.pmod(F.xxhash64("text"), F.lit(2**62)) + F.lit(2**62)
    return docs.withColumn("_given", F.col("doc_id")).withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), made))


def _except(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The identified documents that aren't among the rejected ones, as they came."""
    left = docs.join(rejected.select("doc_id"), "doc_id", "left_anti")
    return left.withColumn("doc_id", F.col("_given")).drop("_given").select(*[c for c in docs.columns if c != "_given"])


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or lie far from their language and source. Null texts fail."""
    docs = _identified(docs)
    return _except(docs, quality_rules(docs).where(~F.col("kept")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete runs of lines that occur earlier, and documents of which nothing is left. Null and empty texts stay."""
    cleaned = remove_repeated_lines(_identified(docs))
    left = cleaned.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    new = {"text": F.col("text"), "doc_id": F.col("row._given"),
           "n_chars": F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("row.n_chars")).cast("long")}
    return left.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest id, and of rows with one id a single one."""
    docs = _identified(docs)
    repeated = docs.groupBy("doc_id").count().where(F.col("count") > 1)
    single = docs.join(repeated, "doc_id", "left_anti").unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return _except(single, near_duplicate_groups(docs).where(~F.col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark. Null texts contain none."""
    docs = _identified(docs)
    return _except(docs, contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
