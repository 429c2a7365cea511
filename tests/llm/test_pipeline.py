"""Test the corpus pipeline stages individually and end to end."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from certfleet.sources.workspace import find_paths, materialize, get_checkpoint_root
from tests.llm.support import (
    collect_by_id,
    documents,
    random_words,
    text,
    with_conflicting_columns,
)

CLEAN_TEXTS = {doc_id: text(random_words(doc_id, 150 + doc_id)) for doc_id in range(60)}
UNSEEN_TEXT = text(random_words(500, 120))

# Synthetic test data: low-quality text, duplicates, a repeated passage and edge-case rows.
INJECTED_DOCS = [
    *((100 + i, text(random_words(i, 1) * (100 + i))) for i in range(20)),
    (200, CLEAN_TEXTS[1].replace(" ", "\n", 3)),
    (201, CLEAN_TEXTS[2] + " and so on"),
    (202, text([UNSEEN_TEXT], CLEAN_TEXTS[3].split()[10:70])),
    (203, text(CLEAN_TEXTS[4].split()[:110])),
    (5, CLEAN_TEXTS[5]),
    (None, text(random_words(501, 150))),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = documents(spark, [*CLEAN_TEXTS.items(), *INJECTED_DOCS]).withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")}
    )
    docs_df = with_conflicting_columns(
        docs_df, "kept", "predicted", "others", "spans", "removed_words", "row"
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    label_rows = [
        (doc_id, int(doc_id < 100)) for doc_id in (*range(60), *range(100, 120))
    ]
    spark.createDataFrame(label_rows, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_cleaning_stage_produces_expected_documents(spark, data_dir):
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    injected_ids_by_stage = [
        [5, 200, 201, 202, 203],
        [201, 202, 203],
        [202, 203],
        [202],
    ]
    for (name, stage), retained_injected_ids in zip(
        corpus_pipeline.STAGES, injected_ids_by_stage
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_df.dtypes
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(
            [*CLEAN_TEXTS, *retained_injected_ids]
        )
    docs_by_id = collect_by_id(docs_df)
    assert {doc_id: row.text for doc_id, row in docs_by_id.items()} == CLEAN_TEXTS | {
        202: UNSEEN_TEXT
    }
    assert all(
        row.n_chars == len(row.text) and row.spans == "mine"
        for row in docs_by_id.values()
    )


def test_full_run_packs_retained_documents_and_checkpoints_each_stage_once(
    spark, data_dir
):
    existing_paths = set(find_paths(spark, f"{get_checkpoint_root(spark)}/*"))
    assert collect_by_id(corpus_pipeline.run(spark, data_dir)).keys() == {
        *CLEAN_TEXTS,
        202,
    }
    new_paths = (
        set(find_paths(spark, f"{get_checkpoint_root(spark)}/*")) - existing_paths
    )
    checkpoint_labels = [
        path.rpartition("/")[2].rpartition("-")[0] for path in new_paths
    ]
    assert sorted(checkpoint_labels) == sorted(
        name for name, _ in corpus_pipeline.STAGES
    )


def test_resumes_from_failed_stage(spark, data_dir, tmp_path):
    first_stage = mock.Mock(
        side_effect=lambda _, docs_df, __: docs_df.filter("doc_id < 3")
    )
    second_stage = mock.Mock(side_effect=OSError("out of space"))
    with mock.patch.object(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    ):
        with pytest.raises(OSError, match="out of space"):
            corpus_pipeline.run_or_resume(spark, data_dir, str(tmp_path))
        second_stage.side_effect = corpus_pipeline.pack_sequences
        packed_df = corpus_pipeline.run_or_resume(spark, data_dir, str(tmp_path))
    assert collect_by_id(packed_df).keys() == {0, 1, 2}
    assert (first_stage.call_count, second_stage.call_count) == (1, 2)


@pytest.mark.parametrize(
    ("rows", "counts"), [([], [0] * 5), ([(1, None), (2, "")], [2, 1, 1, 2, 2])]
)
def test_each_stage_handles_empty_input_and_empty_text(spark, tmp_path, rows, counts):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = documents(spark, rows).withColumn("n_chars", F.lit(None).cast("long"))
    actual = [
        stage(spark, docs_df, str(tmp_path)).count()
        for _, stage in corpus_pipeline.STAGES
    ]
    assert actual == counts
