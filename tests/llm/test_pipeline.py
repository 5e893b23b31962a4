"""The pipeline's stages on made-up documents with null texts, repeated rows, rows without an id and further columns."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from vigil.session import work_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, `row` string, component_id long"


def _prose(seed, words=80):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(2, 9))) for _ in range(400)]
    return " ".join(rng.choices(vocabulary, k=words))


@pytest.fixture(scope="module")
def table(spark):
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "web", len(t or ""), False, "r", -1) for i, t in rows], SCHEMA).repartition(3)
    return make


@pytest.fixture(scope="module")
def folder(spark):
    path = work_path(spark, "benchmark-folder")
    spark.createDataFrame([("q1", _prose(900, 30)), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _run(spark, stage, docs, folder=None):
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr)


def test_rejected_documents_go_with_or_without_an_id(spark, table):
    good = [(i, _prose(i)) for i in range(12)] + [(None, _prose(50)), (3, _prose(3))]
    bad = [(20, "too short"), (None, "short as well"), (21, None), (None, None), (22, "no " * 60)]
    assert _run(spark, pipeline.keep_good_documents, table(good + bad)) == sorted(good, key=repr)


def test_repeated_lines_go_also_without_an_id(spark, table):
    line = _prose(60, 12)
    rows = [(1, line + "\nfirst one"), (2, "second one\n" + line), (3, line), (None, line + "\nno id"), (4, None), (5, "")]
    want = [(1, line + "\nfirst one"), (2, "second one"), (None, "no id"), (4, None), (5, "")]
    got = [(i, t if t is None else t.strip("\n")) for i, t in _run(spark, pipeline.drop_repeated_lines, table(rows))]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_one_document_of_each_group_stays(spark, table):
    a, b, c = _prose(70), _prose(71), _prose(72)
    rows = [(5, a), (2, a + " end"), (2, a + " end"), (None, a), (7, b), (None, c), (None, c), (8, None), (9, "")]
    assert _run(spark, pipeline.keep_one_of_each_group, table(rows)) == sorted([(2, a + " end"), (7, b), (None, c), (8, None), (9, "")], key=repr)


def test_documents_with_benchmark_passages_go(spark, table, folder):
    passage = _prose(900, 30)
    rows = [(1, _prose(80)), (2, _prose(81) + " " + passage), (None, passage.upper()), (None, _prose(82)), (3, None)]
    assert _run(spark, pipeline.drop_contaminated, table(rows), folder) == sorted([rows[0], rows[3], rows[4]], key=repr)


@pytest.mark.parametrize("name,stage", pipeline.STAGES[:-1], ids=[name for name, _ in pipeline.STAGES[:-1]])
def test_a_stage_without_documents(spark, table, folder, name, stage):
    assert _run(spark, stage, table([(1, "x")]).where(F.lit(False)), folder) == []
