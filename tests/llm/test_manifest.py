"""Test the manifest against a reference Merkle tree built level by level in memory."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, count_distinct, lit, upper, when

from lakelevel.llm import queries
from lakelevel.llm.manifest import (
    TreeShape,
    audit,
    build_manifest,
    extend_manifest,
    leaf_digest,
    verify,
)
from lakelevel.llm.witnesses import MerkleAppender
from lakelevel.scratch import materialize
from tests.llm.conftest import EDGE_CASE_ROWS
from tests.support import to_multiset, collect_rows


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(*values):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_reference_merkle_tree(nodes, arity=8):
    """Return the Merkle root and the witness (inclusion proof) for each input node."""
    witnesses = [[] for _ in nodes]
    leaves_per_node = 1
    while len(nodes) > 1:
        for leaf_idx, witness in enumerate(witnesses):
            idx = leaf_idx // leaves_per_node
            start = idx - idx % arity
            witness.append(
                {
                    "before": "".join(nodes[start:idx]),
                    "after": "".join(nodes[idx + 1 : start + arity]),
                }
            )
        nodes, leaves_per_node = [
            digest(*nodes[idx : idx + arity]) for idx in range(0, len(nodes), arity)
        ], leaves_per_node * arity
    return nodes[0], witnesses


def build_reference_manifest(rows, arity=8):
    """Build the expected manifest rows from (doc_id, group, leaf) tuples."""
    groups = defaultdict(list)
    for doc_id, group, leaf in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[2])
    ):
        groups[group].append((doc_id, leaf))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    subtrees = [
        build_reference_merkle_tree([leaf for _, leaf in groups[name]], arity)
        for name in names
    ]
    root, subroot_witnesses = build_reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (
            doc_id,
            name,
            position,
            leaf,
            subroot,
            root,
            witnesses[position] + subroot_witness,
        )
        for name, (subroot, witnesses), subroot_witness in zip(
            names, subtrees, subroot_witnesses
        )
        for position, (doc_id, leaf) in enumerate(groups[name])
    ]


@pytest.mark.parametrize("arity", [2, 3, 8])
def test_appender_root_and_witnesses_match_reference(arity):
    for size in [*range(1, 140), 511, 512, 513]:
        leaves, appender = [digest(str(i)) for i in range(size)], MerkleAppender(arity)
        witnesses = [[] for _ in leaves]
        for leaf, witness in zip(leaves, witnesses):
            appender.append(leaf, [witness])
        assert (appender.finish(), witnesses) == build_reference_merkle_tree(
            leaves, arity
        )


@pytest.mark.parametrize("shape", [TreeShape(), TreeShape(8, 1), TreeShape(2, 3)])
def test_manifest_is_independent_of_block_height(frame, shape):
    names = [None, "", "Z", "a", "de", "en", "é", "Ａ", "😀", "x"]
    sizes = [1, 2, 7, 8, 9, 63, 64, 65, 73, 130]
    rows = [(5 - 3 * i, name) for name, size in zip(names, sizes) for i in range(size)]
    manifest_df = build_manifest(
        frame(rows, "doc_id long, lang string").repartition(3),
        ["doc_id", "lang"],
        shape=shape,
    )
    assert to_multiset(manifest_df) == to_multiset(
        build_reference_manifest([(*row, hash_leaf(*row)) for row in rows], shape.arity)
    )


def test_skewed_group_with_duplicates_gets_unique_positions(spark):
    docs_df = spark.range(60_000, numPartitions=4).selectExpr(
        "if(id % 2 = 0, 7, id) AS doc_id", "'en' AS lang"
    )
    root, _ = build_reference_merkle_tree(
        [hash_leaf(n) for n in sorted(7 if n % 2 == 0 else n for n in range(60_000))]
    )
    verified_df = verify(build_manifest(docs_df, ["doc_id"]), col("leaf"))
    assert to_multiset(
        verified_df.groupBy("root", "verified").agg(count_distinct("position"))
    ) == to_multiset([(root, True, 60_000)])


def test_edge_case_rows_single_row_and_empty_input(odd_docs):
    docs_df = odd_docs.withColumns(
        {name: lit("x") for name in ("lang", "tree", "digest", "position", "witness")}
    )
    expected = build_reference_manifest(
        [(doc_id, "x", hash_leaf(doc_id, text)) for doc_id, text in EDGE_CASE_ROWS]
    )
    assert to_multiset(build_manifest(docs_df, ["doc_id", "text"])) == to_multiset(
        expected
    )
    single_row_df = build_manifest(
        docs_df.where("doc_id = 2"), ["text"], carry={"now": leaf_digest([lit(None)])}
    )
    assert to_multiset(
        verify(single_row_df, col("now")).select("root", "witness", "verified")
    ) == to_multiset([(hash_leaf(""), [], False)])
    assert build_manifest(docs_df.limit(0), ["text"]).count() == 0


def test_extends_stored_manifest_without_source_rows(frame):
    schema = "doc_id long, lang string"
    fields = ["doc_id", "lang"]
    shape = TreeShape(3, 2)
    existing_rows = [(2 * i, name) for name in (None, "en") for i in range(9)]
    new_rows = [(3, "en"), (4, "en"), (None, "en"), (1, "de")]
    manifest_df = materialize(
        build_manifest(frame(existing_rows, schema), fields, shape=shape)
    )
    expected = build_reference_manifest(
        [(*row, hash_leaf(*row)) for row in existing_rows + new_rows], shape.arity
    )
    assert to_multiset(
        extend_manifest(manifest_df, frame(new_rows, schema), fields, shape=shape)
    ) == to_multiset(expected)
    assert to_multiset(
        extend_manifest(manifest_df, frame([], schema), fields, shape=shape)
    ) == to_multiset(manifest_df)


def test_audits_updated_table_against_published_root(frame):
    schema = "doc_id long, text string"
    fields = ["doc_id", "text"]
    unchanged_rows = [(None, None), (1, "long " * 100_000), (2, "twice"), (2, "twice")]
    original_df = frame(
        [*unchanged_rows, (3, None), (4, "a"), (4, "a"), (5, "gone"), (7, "true")],
        schema,
    )
    updated_df = frame(
        [*unchanged_rows, (3, ""), (4, "a"), (6, "new"), (7, "false")], schema
    ).withColumn("leaf", lit(0))
    manifest_df = materialize(
        build_manifest(original_df.withColumn("lang", lit("en")), fields)
    )
    root = manifest_df.first().root

    # Simulate tampering: replace one row's leaf hash and recompute its root to match.
    forged_df = verify(
        manifest_df.replace(hash_leaf(7, "true"), hash_leaf(7, "false")), col("leaf")
    )
    forged_df = forged_df.withColumn("root", col("folded_root"))
    intact = [(None, 1, 1, "intact"), (1, 1, 1, "intact"), (2, 2, 2, "intact")]
    mismatches = [
        (3, 1, 1, "changed"),
        (4, 2, 1, "changed"),
        (5, 1, 0, "missing"),
        (6, 0, 1, "added"),
        (7, 1, 1, "forged"),
    ]
    assert to_multiset(audit(forged_df, root, updated_df, fields)) == to_multiset(
        intact + mismatches
    )
    assert audit(manifest_df.limit(0), root, updated_df.limit(0), fields).isEmpty()


def test_audit_flags_exactly_the_changed_rows(spark, corpus_dir):
    docs_df = queries.read_table(spark, corpus_dir, "documents")
    docs_df = docs_df.withColumn(
        "later", when(col("doc_id") % 3 > 0, col("text")).otherwise(upper("text"))
    )
    rows = {
        row[0]: row
        for row in collect_rows(docs_df.select(*queries.MANIFEST_FIELDS, "later"))
    }
    expected = []
    for doc_id, _, _, leaf, subroot, root, witness in build_reference_manifest(
        [(row[0], row[2], hash_leaf(*row[:5])) for row in rows.values()]
    ):
        *fields, text, updated_text = rows[doc_id]
        computed_root = hash_leaf(*fields, updated_text)
        for step in witness:
            computed_root = digest(step["before"], computed_root, step["after"])
        proof_digest = digest(*(step["before"] + step["after"] for step in witness))
        expected.append(
            (
                doc_id,
                leaf,
                subroot,
                root,
                proof_digest,
                computed_root,
                updated_text == text,
            )
        )
    assert to_multiset(queries.audit_manifest(docs_df, "later")) == to_multiset(
        expected
    )
