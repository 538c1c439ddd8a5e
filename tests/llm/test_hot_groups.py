"""Test that every row gets a result under data skew, with half of all rows in one duplicate group."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, concat, lit, when

from lakelevel.llm import decontamination, licenses, secret_scan, simhash, suffix_tree
from tests.support import to_multiset

N = 60_000

# The token is a fake credential for testing.
DUPLICATE_TEXT = "token=Zq81LmXw72Pk under the sample licence"


@pytest.fixture(scope="module")
def docs(spark):
    """Return a corpus where even rows are exact duplicates, including the id, and each odd row is a unique word."""
    row_id = col("id")
    is_duplicate = col("id") % 2 == 0
    return spark.range(N, numPartitions=4).select(
        when(is_duplicate, 0).otherwise(row_id).alias("doc_id"),
        when(is_duplicate, DUPLICATE_TEXT)
        .otherwise(concat(lit("w"), row_id.cast("string")))
        .alias("text"),
    )


def count_by_group(df, *columns):
    return to_multiset(df.groupBy(col("doc_id") == 0, *columns).count())


def test_duplicates_form_one_group(docs):
    groups = simhash.find_near_duplicate_groups(docs)
    is_component_root = col("component_id") == col("doc_id")
    assert count_by_group(groups, is_component_root) == to_multiset(
        [(True, True, N // 2), (False, True, N // 2)]
    )
    assert count_by_group(simhash.drop_near_duplicates(docs)) == to_multiset(
        [(True, 1), (False, N // 2)]
    )


def test_detects_contamination_in_all_duplicates(frame, docs):
    benchmark = frame([(1, "the sample licence")], "item_id long, text string")
    result = decontamination.find_contamination(docs, benchmark)
    assert count_by_group(result, "n_hit") == to_multiset(
        [(True, 3, N // 2), (False, 0, N // 2)]
    )
    assert count_by_group(
        decontamination.drop_contaminated(docs, benchmark)
    ) == to_multiset([(False, N // 2)])


def test_detects_secret_in_all_duplicates(docs):
    result = secret_scan.scan_secrets(docs, col("doc_id"), col("doc_id"))
    assert count_by_group(result, "secrets.verdict") == to_multiset(
        [(True, ["live"], N // 2), (False, [], N // 2)]
    )


def test_detects_directory_license_in_all_duplicates(frame, docs):
    files = docs.withColumn(
        "path", when(col("doc_id") == 0, "r/LICENSE").otherwise("r/d/f")
    )
    result = licenses.scan_licenses(
        files, frame([("S", "under the sample licence")], "license string, text string")
    )
    assert count_by_group(result, "license", "inherited_from") == to_multiset(
        [(True, "S", None, N // 2), (False, "S", "r", N // 2)]
    )


def test_recognizes_rare_training_word_in_all_duplicates(frame, docs):
    model = suffix_tree.train_model(frame([("sample",)], "text string"))
    scored = suffix_tree.score_documents(docs, model)
    assert count_by_group(scored, "n_known") == to_multiset(
        [(True, 2, N // 2), (False, 1, N // 2)]
    )
