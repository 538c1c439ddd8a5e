"""Token alignment between two tokenizers on the same texts, for cross-tokenizer distillation.

Within each batch, a per-document ``merge_asof`` matches every token's start offset to the other tokenizer's
token that contains it. When two tokens overlap, one contains the other's start, so joining in both
directions finds all overlaps. An alignment group ends where two overlapping tokens share an end offset.

Texts are tokenized once and never shuffled. Corpus-level statistics are computed from the materialized
links, and their size is bounded by the product of the two vocabulary sizes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from lakelevel.llm.batches import (
    byte_offsets,
    get_column,
    pack_binary,
    pieces,
    structs_by_row,
    unpack_binary,
    text_as_utf8,
    with_batch_columns,
)
from lakelevel.llm.byte_tokenizers import ByteTokenizer, TokenizerPair
from lakelevel.llm.words import WordBatch
from lakelevel.operators.skew import lookup_join
from lakelevel.scratch import materialize, materialize_counted
from lakelevel.workers import ship_library

_ALIGNMENT_SCHEMA = """n_a long, n_b long, n_groups long, n_links long, groups string,
    links array<struct<a_id int, b_id int, n long>>"""
_OVERLAPS_FIELD = ", overlaps array<struct<a int, b int>>"
_PAIR_COLUMNS = ["a_id", "b_id"]

# When one side of a group has more tokens than this, its ids are deduplicated before pairing.
_SHORT_SIDE = 8


@dataclass(frozen=True)
class _GroupedTokens:
    """One tokenizer's tokens for a batch, with flags marking the last token of each alignment group."""

    tokens: WordBatch
    closes: np.ndarray

    @property
    def group_no(self) -> np.ndarray:
        return np.cumsum(self.closes) - self.closes

    def members(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token positions, group indices and occurrence counts, deduplicating ids in large groups."""
        group_idx = self.group_no
        weights = np.ones(len(group_idx), np.int64)
        large_group_positions = np.flatnonzero(
            (np.bincount(group_idx) > _SHORT_SIDE)[group_idx]
        )
        keys = (
            group_idx[large_group_positions] << 32
            | self.tokens.ids[large_group_positions]
        )
        _, first_idx, counts = np.unique(keys, return_index=True, return_counts=True)
        weights[large_group_positions] = 0
        weights[large_group_positions[first_idx]] = counts
        positions = np.flatnonzero(weights)
        return positions, group_idx[positions], weights[positions]


def align_tokens(
    docs: DataFrame,
    a: ByteTokenizer,
    b: ByteTokenizer,
    text_column: str = "text",
    overlaps: bool = False,
) -> DataFrame:
    """Tokenize each text, prefixed with a space, using ``a`` and ``b`` and add the alignment columns.

    - ``n_a``, ``n_b``: the token counts.
    - ``groups``, ``n_groups``: the ids between shared token boundaries, as ``a1,a2|b1;a3|b2``, and the group count.
    - ``links``: each ``a_id`` and ``b_id`` that co-occur in a group, with ``n``, the number of such token
      pairs; ``n_links`` is the sum of ``n``.
    - ``overlaps`` (if enabled): the sorted positions ``a`` and ``b`` of all token pairs whose byte ranges overlap.

    A text that is null, empty or not encoded losslessly by both tokenizers has no tokens: its counts
    are zero and the other columns are empty. This includes malformed UTF-8.
    """
    broadcast_tokenizers = docs.sparkSession.sparkContext.broadcast(TokenizerPair(a, b))

    def align_batch(texts: pa.Array) -> dict:
        a_tokens, b_tokens = _tokenize_lossless(texts, broadcast_tokenizers.value)
        pairs = _find_overlapping_tokens(a_tokens, b_tokens)
        group_ends = pairs[pairs["a_end"] == pairs["b_end"]]
        grouped_tokens = [
            _GroupedTokens(
                tokens, np.bincount(group_ends[side], minlength=len(tokens.ids))
            )
            for side, tokens in (("a", a_tokens), ("b", b_tokens))
        ]
        result = {
            "n_a": a_tokens.counts,
            "n_b": b_tokens.counts,
            "n_groups": np.bincount(group_ends["text_no"], minlength=len(texts)),
            "groups": _format_groups(*grouped_tokens),
            **_build_link_columns(*grouped_tokens),
        }
        return (
            result | {"overlaps": _build_overlap_lists(pairs, a_tokens, b_tokens)}
            if overlaps
            else result
        )

    return with_batch_columns(
        docs,
        text_as_utf8(docs, text_column),
        align_batch,
        _ALIGNMENT_SCHEMA + _OVERLAPS_FIELD * overlaps,
    )


def count_pairs(aligned_df: DataFrame) -> DataFrame:
    """Compute the document frequency ``n_documents`` of each linked (``a_id``, ``b_id``), counting duplicate rows.

    ``is_best`` flags the most frequent ``b_id`` for each ``a_id``, including ties.
    """
    counts_df = (
        aligned_df.select(inline("links"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("n_documents"))
    )
    candidates_df = counts_df.groupBy("a_id").agg(
        F.max("n_documents").alias("most"),
        collect_list(struct("b_id", "n_documents")).alias("partners"),
    )
    return candidates_df.select("a_id", "most", inline("partners")).select(
        *_PAIR_COLUMNS,
        "n_documents",
        (col("n_documents") == col("most")).alias("is_best"),
    )


def score_links(aligned_df: DataFrame) -> DataFrame:
    """Replace ``links`` with scores based on the corpus-level frequencies from :func:`count_pairs`.

    ``n_best`` counts a row's links flagged ``is_best``, and ``count_sum`` sums ``n_documents`` over all its
    links; both are zero for rows without links. The input is materialized, so drop the text column first.
    """
    nested_df = aligned_df.select(
        struct("*").withField("links", lit(0)).alias("row"), "links"
    )
    rows_df = materialize(nested_df.withColumn("row_no", monotonically_increasing_id()))
    counts_df, n_pairs = materialize_counted(count_pairs(rows_df))
    links_df = lookup_join(
        rows_df.select("row_no", inline("links")),
        counts_df,
        _PAIR_COLUMNS,
        "inner",
        n_lookup=n_pairs,
    )
    scores_df = links_df.groupBy("row_no").agg(
        F.sum(when(col("is_best"), col("n"))).alias("n_best"),
        F.sum(col("n") * col("n_documents")).alias("count_sum"),
    )
    row = col("row")
    for name in ("n_best", "count_sum"):
        row = row.withField(name, coalesce(name, lit(0)))
    return (
        rows_df.join(scores_df, "row_no", "left")
        .select(row.alias("row"))
        .select("row.*")
        .drop("links")
    )


def transfer_values(
    docs: DataFrame,
    a: ByteTokenizer,
    b: ByteTokenizer,
    values_column: str,
    text_column: str = "text",
    additive: bool = True,
) -> DataFrame:
    """Project an array of per-token values from tokenizer ``a`` onto ``b`` and add it as ``b_values``.

    Additive values, such as teacher log probabilities, are split across overlapping tokens in proportion to byte
    overlap, which preserves each group's sum. Non-additive values, such as loss masks, use a byte-weighted mean.

    Tokenization matches :func:`align_tokens`, so null or empty texts have no tokens. The result is null for rows whose
    array is null or has the wrong length, and for tokens that overlap a null or NaN. No shuffle is required.
    """
    ship_library(docs.sparkSession)
    broadcast_tokenizers = docs.sparkSession.sparkContext.broadcast(TokenizerPair(a, b))

    @arrow_udf("array<double>")
    def transfer_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, values in batches:
            for chunk in pieces(texts):
                yield _transfer_batch_values(
                    *_tokenize_lossless(texts[chunk], broadcast_tokenizers.value),
                    values[chunk],
                    additive,
                )

    a_values = get_column(docs, values_column).cast("array<double>")
    return docs.withColumn(
        "b_values", transfer_udf(text_as_utf8(docs, text_column), a_values)
    )


def _transfer_batch_values(
    a_tokens: WordBatch, b_tokens: WordBatch, values: pa.Array, additive: bool
) -> pa.Array:
    is_valid = pc.list_value_length(values).fill_null(-1).to_numpy() == a_tokens.counts
    a_values = np.zeros(len(a_tokens.ids))
    a_values[is_valid[a_tokens.text_no]] = (
        values.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    )

    a, b, a_end, b_end = (
        _find_overlapping_tokens(a_tokens, b_tokens)[["a", "b", "a_end", "b_end"]]
        .to_numpy(np.int64)
        .T
    )
    a_length = np.diff(byte_offsets(a_tokens.vocabulary))[a_tokens.ids[a]]
    b_length = np.diff(byte_offsets(b_tokens.vocabulary))[b_tokens.ids[b]]
    overlap_bytes = np.minimum(a_end, b_end) - np.maximum(
        a_end - a_length, b_end - b_length
    )
    projected = np.bincount(
        b,
        a_values[a] * overlap_bytes / (a_length if additive else b_length),
        len(b_tokens.ids),
    )
    b_values = pa.array(
        projected[is_valid[b_tokens.text_no]], pa.float64(), from_pandas=True
    )
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(b_tokens.counts * is_valid)),
        b_values,
        mask=pa.array(~is_valid),
    )


def _tokenize_lossless(
    texts: pa.Array, tokenizers: TokenizerPair
) -> Sequence[WordBatch]:
    """Encode with both tokenizers, dropping the tokens of any text that fails to round-trip through either."""
    token_batches = tokenizers.encode(texts)
    expected = pc.binary_replace_slice(texts.cast(pa.binary()), 0, 0, b" ")
    is_lossless = np.logical_and(
        *(pc.equal(side.joined(side.vocabulary), expected) for side in token_batches)
    )
    if is_lossless.all():
        return token_batches
    return [
        WordBatch(
            side.vocabulary,
            side.ids[is_lossless[side.text_no]],
            np.append(0, np.cumsum(side.counts * is_lossless)),
        )
        for side in token_batches
    ]


def _find_overlapping_tokens(a_tokens: WordBatch, b_tokens: WordBatch) -> pd.DataFrame:
    """Return the batch positions ``a`` and ``b`` and the end offsets of all overlapping token pairs."""
    a_ranges = _byte_ranges(a_tokens, "a")
    b_ranges = _byte_ranges(b_tokens, "b")
    a_to_b = pd.merge_asof(
        a_ranges, b_ranges, left_on="a_start", right_on="b_start", by="text_no"
    )
    b_to_a = pd.merge_asof(
        b_ranges, a_ranges, left_on="b_start", right_on="a_start", by="text_no"
    )
    output_columns = ["text_no", "a", "b", "a_end", "b_end"]
    return pd.concat(
        [
            a_to_b[output_columns],
            b_to_a.loc[b_to_a["a_start"] < b_to_a["b_start"], output_columns],
        ]
    )


def _byte_ranges(tokens: WordBatch, side: str) -> pd.DataFrame:
    """Return each token's byte range. Offsets are batch-relative, so they stay sorted for ``merge_asof``."""
    lengths = np.diff(byte_offsets(tokens.vocabulary)).astype(np.int32)[tokens.ids]
    ends = np.cumsum(lengths, dtype=np.int32)
    positions = np.arange(len(ends), dtype=np.int32)
    ranges = {
        "text_no": tokens.text_no,
        side: positions,
        f"{side}_start": ends - lengths,
        f"{side}_end": ends,
    }
    return pd.DataFrame(ranges, copy=False)


def _build_overlap_lists(
    pairs: pd.DataFrame, a_tokens: WordBatch, b_tokens: WordBatch
) -> pa.Array:
    text_idx, a, b = pairs.sort_values(["a", "b"])[["text_no", "a", "b"]].to_numpy().T
    fields = {"a": a - a_tokens.offsets[text_idx], "b": b - b_tokens.offsets[text_idx]}
    return structs_by_row(
        text_idx,
        len(a_tokens.counts),
        {name: v.astype(np.int32) for name, v in fields.items()},
    )


def _build_link_columns(a: _GroupedTokens, b: _GroupedTokens) -> dict:
    (a_positions, a_groups, a_weights), (b_positions, b_groups, b_weights) = (
        a.members(),
        b.members(),
    )
    b_sizes = np.bincount(b_groups)
    fanout = b_sizes[a_groups]
    left_idx = np.repeat(np.arange(len(a_positions)), fanout)
    right_idx = (
        np.arange(len(left_idx))
        + (np.cumsum(b_sizes)[a_groups] - np.cumsum(fanout))[left_idx]
    )

    shape = len(a.tokens.counts), len(a.tokens.vocabulary), len(b.tokens.vocabulary)
    a_keys = (a.tokens.text_no * shape[1] + a.tokens.ids)[a_positions] * shape[2]
    keys = pa.array(
        a_keys[left_idx] + b.tokens.ids[b_positions][right_idx]
    ).dictionary_encode()
    pair_counts = np.bincount(
        keys.indices, a_weights[left_idx] * b_weights[right_idx]
    ).astype(np.int64)
    # Dictionary encoding preserves first-occurrence order, so the distinct keys are already sorted by text.
    text_idx, a_ids, b_ids = np.unravel_index(keys.dictionary.to_numpy(), shape)
    fields = {
        "a_id": a_ids.astype(np.int32),
        "b_id": b_ids.astype(np.int32),
        "n": pair_counts,
    }
    return {
        "n_links": np.bincount(text_idx, pair_counts, shape[0]).astype(np.int64),
        "links": structs_by_row(text_idx, shape[0], fields),
    }


def _format_groups(a: _GroupedTokens, b: _GroupedTokens) -> pa.Array:
    """Serialize each token as its id plus a separator, with each group's ``a`` tokens before its ``b`` tokens."""
    a_ends, b_ends = (np.flatnonzero(side.closes) + 1 for side in (a, b))
    separators = ",", "|", ";", ""
    a_sep_idx, b_sep_idx = a.closes, 2 * b.closes
    b_sep_idx[b.tokens.offsets[1:][b.tokens.counts > 0] - 1] = separators.index("")

    string_idx = np.empty(len(a.closes) + len(b.closes), np.int64)
    for side, sep_idx, other_offsets in (
        (a, a_sep_idx, np.append(0, b_ends)),
        (b, b_sep_idx, a_ends),
    ):
        string_idx[np.arange(len(sep_idx)) + other_offsets[side.group_no]] = (
            side.tokens.ids * len(separators) + sep_idx
        )
    id_strings = _build_id_strings(
        max(len(side.tokens.vocabulary) for side in (a, b)), separators
    )
    data, offsets = unpack_binary(id_strings.take(string_idx))
    return pack_binary(data, offsets[a.tokens.offsets + b.tokens.offsets]).view(
        pa.string()
    )


@cache
def _build_id_strings(n_ids: int, separators: tuple[str, ...]) -> pa.Array:
    return pa.array(
        [f"{token_id}{sep}" for token_id in range(n_ids) for sep in separators],
        pa.binary(),
    )
