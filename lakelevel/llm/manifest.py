"""Build a Merkle manifest: one root hash per dataset and an inclusion proof (witness) per row.

The leaves of each group, such as a language, are numbered and split into blocks aligned with the
tree. A task streams each block through a :class:`MerkleAppender`. Block roots are combined the same
way, tier by tier, followed by the group subroots. A task therefore holds at most one block at a time,
regardless of the size or number of groups.

Roots are computed bottom-up, then each block root's proof is propagated down to its leaves.
The texts are read once, and neither the texts nor the leaf proofs are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from lakelevel.functions.numbers import floor_div
from lakelevel.llm.batches import get_column
from lakelevel.llm.witnesses import MerkleAppender, Witness
from lakelevel.operators.ordering import OrderedGroups
from lakelevel.scratch import materialize
from lakelevel.workers import ship_library

_PROOF_STEP_SCHEMA = StructType().add("before", "string").add("after", "string")
_PROOF_SCHEMA = (
    StructType()
    .add("subroot", "string")
    .add("root", "string")
    .add("witness", ArrayType(_PROOF_STEP_SCHEMA))
)


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree layout: a node has up to ``arity`` children, and a block is a subtree of ``block_height`` levels."""

    arity: int = 8
    block_height: int = 4

    def __post_init__(self):
        if self.arity < 2 or self.block_height < 1:
            raise ValueError(
                "need an arity of at least 2 and blocks of at least one level"
            )

    def block_of(self, position: Column) -> Column:
        return floor_div(position, self.arity**self.block_height)

    def append_block(self, block: pa.Table, witnesses: Sequence[Witness] = ()) -> str:
        """Return the root hash of a sorted block. Blocks after the first are extended to the full block height."""
        appender = MerkleAppender(self.arity)
        for i, digest in enumerate(block["digest"].to_pylist()):
            appender.append(digest, list(witnesses[i : i + 1]))
        return appender.finish(self.block_height if block["block"][0].as_py() else 0)


def leaf_digest(values: Sequence[Column]) -> Column:
    """Return the SHA-256 of the values, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    length_prefixed = [
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    ]
    return sha2(concat(*[coalesce(field, lit("-")) for field in length_prefixed]), 256)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str],
    group_column: str = "lang",
    id_column: str = "doc_id",
    shape: TreeShape = TreeShape(),
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``group``, ``position`` in the group, ``leaf``, ``subroot``, ``root`` and ``witness`` per row.

    A leaf is the :func:`leaf_digest` of ``fields``, which distinguishes null from an empty string. Leaves are
    sorted by id and then digest, and subroots by group with nulls first. Duplicate rows get separate positions.
    A single node is its own subroot or root, and an empty table has no root. ``carry`` defines passthrough
    columns computed from each row; they are shuffled, so keep them small.
    """
    return _build_merkle_tree(
        _build_leaves(docs, fields, group_column, id_column, carry or {}), shape
    )


def extend_manifest(
    manifest: DataFrame,
    docs: DataFrame,
    fields: Sequence[str],
    group_column: str = "lang",
    id_column: str = "doc_id",
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Add ``docs`` to a stored ``manifest``, giving the same result as :func:`build_manifest` on all rows.

    Only the new texts are read. The tree is rebuilt with the stored leaves, since a new root changes every proof.
    Rows already in the manifest are not deduplicated. With no new rows, the root is unchanged if and only if
    the stored leaves are complete.
    """
    stored_leaves = manifest.selectExpr(
        "`group` AS tree", "doc_id AS id", "leaf AS digest"
    )
    new_leaves = _build_leaves(docs, fields, group_column, id_column, {})
    return _build_merkle_tree(
        new_leaves.unionByName(stored_leaves, allowMissingColumns=True), shape
    )


def verify(manifest: DataFrame, leaf: Column) -> DataFrame:
    """Add ``folded_root``, recomputed from ``leaf`` and each row's proof, and ``verified``, true if it equals the root.

    ``leaf`` is the row's current digest. A null digest, as for a deleted row, fails verification.
    """
    computed_root = aggregate(
        "witness",
        leaf,
        lambda node, step: sha2(concat(step.before, node, step.after), 256),
    )
    return manifest.withColumn("folded_root", computed_root).withColumn(
        "verified", col("folded_root").eqNullSafe(col("root"))
    )


def audit(
    manifest: DataFrame,
    root: str,
    docs: DataFrame,
    fields: Sequence[str],
    id_column: str = "doc_id",
) -> DataFrame:
    """Reconcile a manifest with ``docs``, returning ``rows_listed``, ``rows_found`` and ``status`` per ``doc_id``.

    Pass the published ``root``, since the manifest itself may have been tampered with. An id whose proof fails
    against it is ``forged``; all others are ``added``, ``missing``, ``changed`` or ``intact``. Null is treated as
    a regular id, and a missing or extra duplicate counts as a change. Only ids and digests are shuffled. A row
    deleted or duplicated on both sides can only be detected by recomputing the root with :func:`extend_manifest`.
    """
    checked_manifest = verify(manifest.withColumn("root", lit(root)), col("leaf"))
    expected = checked_manifest.selectExpr(
        "doc_id", "leaf", "verified", "true AS is_listed"
    )
    leaf = leaf_digest([get_column(docs, name) for name in fields])
    actual = docs.select(get_column(docs, id_column), leaf, lit(True), lit(False))
    by_leaf = (
        expected.union(actual)
        .groupBy("doc_id", "leaf")
        .agg(
            count_if("is_listed").alias("n_listed"),
            count_if(~col("is_listed")).alias("n_found"),
            bool_and("verified").alias("verified"),
        )
    )
    status = (
        when(~bool_and("verified"), "forged")
        .when(F.sum("n_listed") == 0, "added")
        .when(F.sum("n_found") == 0, "missing")
        .when(bool_or(col("n_listed") != col("n_found")), "changed")
        .otherwise("intact")
    )
    return by_leaf.groupBy("doc_id").agg(
        F.sum("n_listed").alias("rows_listed"),
        F.sum("n_found").alias("rows_found"),
        status.alias("status"),
    )


def _build_leaves(
    docs: DataFrame,
    fields: Sequence[str],
    group_column: str,
    id_column: str,
    carry: Mapping[str, Column],
) -> DataFrame:
    passthrough_columns = [value.alias(name) for name, value in carry.items()]
    return docs.select(
        get_column(docs, group_column).alias("tree"),
        get_column(docs, id_column).alias("id"),
        leaf_digest([get_column(docs, name) for name in fields]).alias("digest"),
        struct(lit(0).alias("__nothing"), *passthrough_columns).alias("carried"),
    )


def _build_merkle_tree(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    ship_library(leaves.sparkSession)

    def with_root_proof(roots: DataFrame) -> DataFrame:
        empty_witness = array().cast(_PROOF_SCHEMA["witness"].dataType)
        return roots.withColumns(
            {"subroot": col("digest"), "root": col("digest"), "witness": empty_witness}
        )

    def build_subroot_proofs(subroots: DataFrame) -> DataFrame:
        group_nodes = subroots.select(
            lit(0).alias("tree"), col("tree").alias("id"), "digest"
        )
        proofs = _with_merkle_proofs(
            _with_positions(group_nodes), shape, with_root_proof
        )
        return proofs.selectExpr(
            "id AS tree", "0L AS position", "digest AS subroot", "root", "witness"
        )

    return (
        _with_merkle_proofs(_with_positions(leaves), shape, build_subroot_proofs)
        .selectExpr(
            "id AS doc_id",
            "tree AS `group`",
            "position",
            "digest AS leaf",
            *_PROOF_SCHEMA.names,
            "carried.*",
        )
        .drop("__nothing")
    )


def _with_positions(nodes: DataFrame) -> DataFrame:
    """Add each node's ``position`` in its ``tree``, using the row number to break ties between identical nodes."""
    indexed = materialize(nodes.withColumn("row_no", monotonically_increasing_id()))
    ordered = OrderedGroups.spread(indexed, ["tree"], ["id", "digest", "row_no"])
    ranked = ordered.with_preceding(position=(F.sum, lit(1))).rows
    return materialize(ranked.fillna({"position": 0}).drop("row_no"))


def _with_merkle_proofs(
    nodes: DataFrame,
    shape: TreeShape,
    build_root_proofs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``subroot``, ``root`` and ``witness``; ``build_root_proofs`` supplies them for the root of each tree."""
    block_nodes = nodes.withColumn("block", shape.block_of(col("position")))
    blocks = block_nodes.groupBy("tree", "block")
    witness_type = to_arrow_type(_PROOF_SCHEMA["witness"].dataType)

    def compute_block_root(block: pa.Table) -> pa.Table:
        digest = shape.append_block(block.sort_by("position"))
        return pa.table(
            {
                "tree": block["tree"][:1],
                "position": block["block"][:1],
                "digest": [digest],
            }
        )

    def with_proofs(block: pa.Table, block_root: pa.Table) -> pa.Table:
        block, witnesses = block.sort_by("position"), [[] for _ in range(len(block))]
        shape.append_block(block, witnesses)
        (root_proof,) = block_root.select(_PROOF_SCHEMA.names).to_pylist()
        for name in ("subroot", "root"):
            block = block.append_column(name, pa.repeat(root_proof[name], len(block)))
        full_witnesses = [witness + root_proof["witness"] for witness in witnesses]
        return block.append_column(
            "witness", pa.array(full_witnesses, witness_type)
        ).drop_columns("block")

    digests = block_nodes.select("tree", "position", "digest", "block")
    roots = materialize(
        digests.groupBy("tree", "block").applyInArrow(
            compute_block_root, digests.drop("block").schema
        )
    )
    root_proofs = (
        build_root_proofs(roots)
        if roots.where("position > 0").isEmpty()
        else _with_merkle_proofs(roots, shape, build_root_proofs)
    )
    return blocks.cogroup(root_proofs.groupBy("tree", "position")).applyInArrow(
        with_proofs, StructType([*nodes.schema, *_PROOF_SCHEMA])
    )
