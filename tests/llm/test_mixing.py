"""Test source mixing against exact reference targets and systematic sampling invariants."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit

from lakelevel.llm import queries
from lakelevel.llm.mixing import (
    MixConfig,
    sample_documents,
    mix_sources,
    compute_source_targets,
    write_shards,
)
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text
from tests.support import to_multiset, get_final_plan, collect_rows

WEIGHTS = "source string, weight double"
SOURCED = "doc_id long, text string, source string"


def compute_reference_targets(sizes, weights, config):
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining = Fraction(config.scale) * sum(sizes.values())
    limits = {name: Fraction(config.max_epochs) * size for name, size in sizes.items()}
    while remaining and (
        eligible := [
            name for name in sizes if weights.get(name) and targets[name] < limits[name]
        ]
    ):
        share = remaining / sum(weights[name] for name in eligible)
        remaining = 0
        for name in eligible:
            uncapped = targets[name] + share * weights[name]
            targets[name], remaining = min(uncapped, limits[name]), remaining + max(
                uncapped - limits[name], 0
            )
    return {name: pytest.approx(float(target)) for name, target in targets.items()}


def assert_systematic_sample(sampled_rows):
    """Assert that each source has consecutive draw numbers and cumulative counts within one of the expected count."""
    by_source = defaultdict(list)
    for row in sampled_rows:
        by_source[row.source].append(row)
    for rows in by_source.values():
        rate = rows[0].target / (rows[0].source_size or 1)
        draws = sorted((draw_no, row.size) for row in rows for draw_no in row.draws)
        assert [draw_no for draw_no, _ in draws] == list(range(1, len(draws) + 1))
        assert [size for _, size in draws] == sorted(size for _, size in draws)
        assert all(
            len(row.draws) in ({math.floor(rate), math.ceil(rate)} if row.size else {0})
            for row in rows
        )
        for size in {row.size for row in rows}:
            prefix_counts = [len(row.draws) for row in rows if 0 < row.size <= size]
            assert abs(sum(prefix_counts) - rate * len(prefix_counts)) < 1
        assert abs(sum(size for _, size in draws) - rows[0].target) <= max(
            row.size for row in rows
        )


@pytest.mark.parametrize(
    "recipe", [MixConfig(0), MixConfig(0.3, 1), MixConfig(1.5, 2), MixConfig(9, 2.5)]
)
def test_excess_over_source_cap_is_redistributed_by_weight(frame, recipe):
    sizes = {
        "tiny": 3,
        "small": 400,
        "large": 1500,
        "huge": 5000,
        "empty": 0,
        "unweighted": 50,
        None: 70,
    }
    weights = {"tiny": 50, "small": 5, "large": 4, "huge": 1, "empty": 9, None: 2}
    invalid_weights = [
        ("unweighted", value) for value in (None, -1.0, math.nan, math.inf)
    ] + [("unknown", 3.0)]
    split_weights = [(name, weight / 2) for name, weight in weights.items()] * 2
    targets_df = compute_source_targets(
        frame(list(sizes.items()), "source string, source_size long"),
        frame(split_weights + invalid_weights, WEIGHTS),
        recipe,
    )
    assert dict(
        collect_rows(targets_df.select("source", "target"))
    ) == compute_reference_targets(sizes, weights, recipe)


def test_mix_matches_sample_regardless_of_row_order_and_partitioning(frame):
    rows = [
        (i % 290, generate_text(i % 290, i % 29), "abc"[i % 290 % 3])
        for i in range(300)
    ]
    weights_df = frame([("a", 8.0), ("b", 3.0), ("c", 1.0)], WEIGHTS)
    config = MixConfig(1.1, 3)
    sampled_df = sample_documents(frame(rows, SOURCED), weights_df, config)
    assert_systematic_sample(sampled_df.collect())
    assert "Python" not in get_final_plan(sampled_df) and "Arrow" not in get_final_plan(
        sampled_df
    )
    mixed_df = mix_sources(
        frame(rows[::-1], SOURCED).repartition(5), weights_df, config
    )
    assert to_multiset(mixed_df) == to_multiset(
        (*rows[row.doc_id], draw_no)
        for row in sampled_df.collect()
        for draw_no in row.draws
    )
    assert to_multiset(
        sample_documents(frame(rows, SOURCED), weights_df, MixConfig(1.1, 3, seed=1))
    ) != to_multiset(sampled_df)


def test_random_offset_makes_sampling_unbiased(spark):
    docs_df = spark.range(4000).selectExpr(
        "id AS doc_id", "'one word' AS text", "string(id) AS source"
    )
    sampled_df = sample_documents(
        docs_df, docs_df.selectExpr("source", "1 AS weight"), MixConfig(0.25)
    )
    assert sampled_df.agg(avg(F.size("draws"))).first()[0] == pytest.approx(
        0.25, abs=0.03
    )


def test_skewed_source_with_duplicates_is_sampled_systematically(spark, frame):
    docs_df = spark.range(90_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, id, 0) AS doc_id",
        "'a b' AS text",
        "if(id % 3 = 0, string(id % 7), NULL) AS source",
    )
    assert_systematic_sample(
        sample_documents(
            docs_df, frame([(None, 9.0), ("1", 1.0)], WEIGHTS), MixConfig(0.77)
        ).collect()
    )


def test_shards_preserve_source_proportions_in_deterministic_order(frame, tmp_path):
    rows = [
        (i, generate_text(i, 1 + i % 40), [None, "a", "a", "b"][i % 4])
        for i in range(900)
    ]
    mixed_df = mix_sources(
        frame(rows, SOURCED),
        frame([(None, 5.0), ("a", 2.0), ("b", 1.0)], WEIGHTS),
        MixConfig(1.5, 3),
    )
    sharded_df = write_shards(mixed_df, str(tmp_path / "first"), 7)
    assert to_multiset(sharded_df.drop("shard")) == to_multiset(mixed_df)
    sharded_rows = sharded_df.collect()
    word_counts = Counter()
    totals = Counter()
    for row in sharded_rows:
        word_counts[row.source, row.shard] += len(row.text.split())
        totals[row.source] += len(row.text.split())
    assert all(
        abs(word_counts[source, shard] - total / 7) <= 40
        for source, total in totals.items()
        for shard in range(7)
    )
    assert (
        len({(row.doc_id, row.shard) for row in sharded_rows})
        == len(sharded_rows)
        > len(rows)
    )

    write_shards(sharded_df.repartition(3), str(tmp_path / "again"), 7)
    first_run, second_run = (
        [
            pq.ParquetFile(path).read().to_pydict()
            for path in sorted(tmp_path.glob(f"{name}/*/*.parquet"))
        ]
        for name in ("first", "again")
    )
    assert first_run == second_run and len(first_run) == 7
    assert all(
        sum(x != y for x, y in pairwise(shard["source"])) > len(shard["source"]) / 3
        for shard in first_run
    )


def test_edge_case_rows_and_empty_input(frame, odd_docs, tmp_path):
    docs_df = odd_docs.withColumns(
        {name: lit("s") for name in ("shard", "source", "size", "target", "draw_no")}
    )
    weights_df = frame([("s", 1.0)], WEIGHTS)
    sampled_df = sample_documents(docs_df, weights_df, MixConfig(2))
    sizes = [len((text or "").encode().split()) for _, text in EDGE_CASE_ROWS]
    assert to_multiset(
        sampled_df.select("doc_id", "size", F.size("draws"))
    ) == to_multiset(
        (doc_id, size, 2 * bool(size))
        for (doc_id, _), size in zip(EDGE_CASE_ROWS, sizes)
    )
    mixed_df = mix_sources(docs_df, weights_df, MixConfig(2))
    assert mixed_df.columns == docs_df.columns
    assert to_multiset(mixed_df.select("doc_id", "text")) == to_multiset(
        2 * [row for row, size in zip(EDGE_CASE_ROWS, sizes) if size]
    )
    assert (
        sample_documents(docs_df.limit(0), weights_df).count()
        == mix_sources(docs_df, weights_df.limit(0)).count()
        == 0
    )
    assert to_multiset(
        write_shards(mixed_df, str(tmp_path / "odd"), 30).drop("shard")
    ) == to_multiset(mixed_df.drop("shard"))
    assert write_shards(mixed_df.limit(0), str(tmp_path / "empty"), 2).count() == 0


def test_mixed_sources_query_matches_reference_targets(spark, corpus_dir):
    docs = {
        row.doc_id: row
        for row in queries.read_table(spark, corpus_dir, "documents").collect()
    }
    word_counts = {
        doc_id: len((row.text or "").encode().split()) for doc_id, row in docs.items()
    }
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, row in docs.items():
        sizes[row.source] += word_counts[doc_id]
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], word_counts[doc_id])
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    targets = compute_reference_targets(
        sizes, dict(zip(names, cycle([5, 2, 1]))), MixConfig(1.5, 2)
    )
    for row in queries.mixed_sources(spark, corpus_dir).collect():
        source = docs.pop(row.doc_id).source
        assert (row.size, row.source_size, row.target) == (
            word_counts[row.doc_id],
            sizes[source],
            targets[source],
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[source] += row.taken
    assert not docs and all(
        abs(sampled_sizes[name] - targets[name].expected) <= max_doc_sizes[name]
        for name in names
    )
