"""Test that each pipeline stage drops or modifies the expected documents and preserves clean ones."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from lakelevel.llm import queries
from lakelevel.scratch import materialize, new_scratch_path
from tests.llm.conftest import DOC_SCHEMA, generate_text
from tests.support import get_final_plan, collect_rows

# The low-quality text and the email address are synthetic test data.
INJECTED_DOCS = [
    (100, generate_text(100, 200).replace(" ", "$$$ ")),
    (101, None),
    (102, generate_text(0, 400)),
    (103, generate_text(104, 3000)),
    (104, generate_text(104, 3000) + " more"),
    (
        105,
        f"{generate_text(105, 99)} {generate_text(999, 12)} {generate_text(106, 99)}",
    ),
    (106, generate_text(107, 200) + " jo@example.com on May 1, 1990"),
]


@pytest.fixture(scope="module")
def folder(frame, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs_df = frame(
        [(doc_id, generate_text(doc_id, 400)) for doc_id in range(20)] + INJECTED_DOCS,
        DOC_SCHEMA,
    )
    docs_df.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels_df = frame([(doc_id, 1) for doc_id in range(10)], "doc_id long, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    frame([(1, generate_text(999, 30))], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_or_modifies_only_expected_documents(spark, folder):
    docs_df = queries.read_table(spark, folder, "documents")
    affected_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs_df = dict(collect_rows(docs_df.drop("n_chars"))), materialize(
            stage(spark, docs_df, folder)
        )
        assert docs_df.dtypes == [
            ("doc_id", "bigint"),
            ("text", "string"),
            ("n_chars", "bigint"),
        ]
        after = dict(collect_rows(docs_df.drop("n_chars")))
        affected_ids.append(
            sorted(
                doc_id
                for doc_id in before
                if doc_id not in after or after[doc_id] != before[doc_id]
            )
        )
    assert affected_ids == [[100, 101], [102, 104], [105], [106]]
    assert docs_df.where(length("text") != col("n_chars")).count() == 0

    result = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in result} == set(after)
    assert all(row.decodes_to_text and row.n_tokens for row in result)


def test_empty_corpus_returns_no_rows_and_cleans_up_intermediates(
    spark, folder, tmp_path
):
    for name in ("documents", "labels", "benchmark"):
        queries.read_table(spark, folder, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    scratch_dir = Path(new_scratch_path(spark, "any").removeprefix("file:")).parent
    existing_paths = set(scratch_dir.glob("*"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert [
        path.name.partition("_")[0]
        for path in set(scratch_dir.glob("*")) - existing_paths
    ] == ["bpe"]


def test_deduplication_does_not_shuffle_text(spark, folder):
    deduplicated_df = corpus_pipeline.deduplicate(
        spark, queries.read_table(spark, folder, "documents"), folder
    )
    assert "Exchange hashpartitioning" not in get_final_plan(deduplicated_df)


def test_pseudonymise_accepts_non_numeric_length_and_uses_secret_key(
    spark, frame, folder
):
    docs_df = frame([(1, "jo@example.com", "many")], f"{DOC_SCHEMA}, n_chars string")
    first, second = (
        corpus_pipeline.pseudonymise(spark, docs_df, folder).first() for _ in range(2)
    )
    assert (
        first == second and first.n_chars == "many" and first.text != "jo@example.com"
    )
    assert queries.get_pseudonym_key(spark) != queries._random_key(
        "another application"
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, odd_docs, no_docs, name, stage
):
    result_df = stage(spark, odd_docs, folder)
    assert 0 < result_df.count() <= odd_docs.count() and (
        name == "bpe" or result_df.dtypes == odd_docs.dtypes
    )
    assert stage(spark, no_docs, folder).count() == 0
