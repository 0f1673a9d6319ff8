"""Tests for the corpus pipeline on synthetic documents seeded with a case for each stage."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from cabledger.storage import materialize
from tests.llm.made_up import make_docs_df, make_edge_case_docs, prose
from tests.llm.test_toxicity import comment
from tests.support.events import recorded_work

ITEM, PASSAGE = prose(60, 40), prose(61, 70)
SEEDED_DOCS = {
    "original": (1001, f"{prose(62, 600)} {PASSAGE}"),
    "toxic": comment(1005),
    "near copy": (1002, f"{prose(62, 600).replace('ka', 'KA')}  {PASSAGE}"),
    "quotes": (1003, f"{prose(63, 200)}|{PASSAGE}"),
    "only quotes": (1004, PASSAGE),
    "contaminated": (1006, f"{prose(64, 100)} {ITEM}"),
}


def write_data_folder(spark, folder, docs):
    docs_df = make_docs_df(spark, docs, clashing=True).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    tables = {
        "documents": docs_df,
        "labels": spark.range(100, 300).selectExpr(
            "id AS doc_id", "int(id % 5 = 0) AS toxic"
        ),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return docs_df


@pytest.fixture(scope="module")
def kept(spark, tmp_path_factory):
    """Return the input rows followed by the output rows of each stage."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = [
        *make_edge_case_docs(),
        *map(comment, range(100, 300)),
        *SEEDED_DOCS.values(),
    ]
    stage_dfs = [write_data_folder(spark, folder, docs)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def test_seeded_documents_are_dropped_at_expected_stage(kept):
    stages_passed = {
        case: sum(any(row.doc_id == doc_id for row in rows) for rows in kept[1:])
        for case, (doc_id, _) in SEEDED_DOCS.items()
    }
    assert stages_passed == {
        "toxic": 0,
        "near copy": 1,
        "only quotes": 2,
        "contaminated": 3,
        "original": 5,
        "quotes": 5,
    }


def test_removes_duplicate_passage_and_preserves_clean_documents(kept):
    texts = {row.doc_id: row.text for row in kept[4]}
    clean_docs = dict(
        [SEEDED_DOCS["original"], *(comment(n) for n in range(100, 300) if n % 5)]
    )
    assert texts[1003] == f"{prose(63, 200)}|" and clean_docs.items() <= texts.items()
    assert all(row.n_chars == (row.text and len(row.text)) for row in kept[4])
    assert {(row.removed, row.score, row["a.b"]) for row in kept[4]} == {("mine",) * 3}


def test_packs_all_remaining_documents(kept):
    packed_doc_counts = Counter(chunk.doc_id for chunk in kept[5] if chunk.start == 0)
    assert packed_doc_counts == Counter(row.doc_id for row in kept[4])


def test_empty_corpus(spark, folder):
    write_data_folder(spark, folder, [])
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_build_resumes_from_failed_stage(spark, folder, monkeypatch):
    write_data_folder(spark, folder, [(doc_id, "text") for doc_id in range(10)])
    started_stages = []

    def make_filter_stage(name, condition):
        def stage(spark, docs_df, data_dir):
            started_stages.append(name)
            return docs_df.filter(condition)

        return name, stage

    even_stage = make_filter_stage("even", "doc_id % 2 = 0")
    output_dir = f"{folder}/built"
    failing_stage = make_filter_stage(
        "small", "doc_id < 5 OR raise_error('lost') IS NULL"
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", [even_stage, failing_stage])
    with pytest.raises(PySparkException, match="lost"):
        corpus_pipeline.build(spark, folder, output_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [even_stage, make_filter_stage("small", "doc_id < 5")],
    )
    tables = corpus_pipeline.build(spark, folder, output_dir)
    assert started_stages == ["even", "small", "small"]
    assert sorted(row.doc_id for row in tables["small"].collect()) == [0, 2, 4]


def test_dropping_near_duplicates_does_not_broadcast_grid_cells(spark, tmp_path):
    docs_df = make_docs_df(
        spark, [(doc_id, prose(doc_id // 2, 30)) for doc_id in range(6)]
    )
    with recorded_work(spark, tmp_path) as work:
        deduplicated_rows = corpus_pipeline.near_duplicates(
            spark, docs_df, str(tmp_path)
        ).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == [0, 2, 4]
    assert work.nodes("Generate") and not work.broadcast_unmeasured("cell")
