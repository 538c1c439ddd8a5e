"""Mix sources to target weights using systematic sampling (Madow, 1949).

A document's expected copy count is its source's target divided by the source's size. These counts are
cumulatively summed per source and shifted by one random offset. A document is drawn once for each integer
its interval crosses, so its actual count is always the floor or ceiling of its expected count.

Documents are sorted by size so that rounding errors cancel: a source deviates from its target by less
than its largest document. Sources stay in a DataFrame, cumulative sums use equal-sized blocks regardless
of source skew, and only DataFrame expressions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from lakelevel.llm.batches import get_column, text_or_empty
from lakelevel.operators.ordering import OrderedGroups
from lakelevel.operators.skew import lookup_join
from lakelevel.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"

# Expected copy counts are exact decimals so that their sums do not depend on partitioning.
_DIGITS = 15
_COPIES_TYPE = f"decimal(24, {_DIGITS})"


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: target ``scale`` times the corpus word count, capping each source at ``max_epochs`` passes."""

    scale: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        if not (self.scale >= 0 and 0 < self.max_epochs <= 1_000_000):
            raise ValueError(
                "need a scale of at least 0, and max_epochs above 0 and up to a million"
            )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return the mixed dataset: one row per draw from :func:`sample_documents`, with its ``draw_no``."""
    column_mapping = {"doc_id": id_column, "source": source_column, "text": text_column}
    rows = materialize(
        docs.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("row_no")
        )
    )
    projected = rows.select(
        "row_no",
        *[col("row")[column].alias(name) for name, column in column_mapping.items()],
    )
    draws = _assign_draws(
        _compute_document_sizes(projected, col("row_no"), *column_mapping),
        weights,
        config,
    ).select("row_no", "draws")
    sampled = rows.join(draws.where(size("draws") > 0), "row_no").select(
        "row", explode("draws").alias("draw")
    )
    return sampled.select(
        col("row").withField("draw_no", col("draw")).alias("row")
    ).select("row.*")


def write_shards(
    mixed: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    source_column: str = "source",
) -> DataFrame:
    """Write :func:`mix_sources` output to a new directory, one Parquet file per ``shard``, and read it back.

    Each source's draws are assigned round-robin from a random starting shard, so each shard is itself a
    systematic sample: it has its share of every source's words to within that source's largest document.
    Copies of a row go to different shards as long as there are enough. Row order within a file is random and
    determined only by ``seed``. An existing ``shard`` column is replaced, and empty shards produce no file.
    """
    if n_shards < 1:
        raise ValueError(f"a mix needs at least one shard, got {n_shards}")
    source = get_column(mixed, source_column)
    draw_no = get_column(mixed, "draw_no")
    first_shard = pmod(xxhash64(lit("shard"), lit(seed), source), lit(n_shards))
    sharded = mixed.drop("shard").withColumn(
        "shard", ((first_shard + draw_no) % n_shards).cast("int")
    )
    sort_key = xxhash64(lit(seed), source, draw_no)
    ordered = sharded.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", sort_key
    )
    ordered.write.mode("errorifexists").partitionBy("shard").parquet(path)
    return mixed.sparkSession.read.schema(sharded.schema).parquet(path)


def sample_documents(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``draws`` for each row.

    Sizes count words delimited by ASCII whitespace, and targets come from :func:`compute_source_targets`.
    ``draws`` lists the row's draw numbers, which start at 1 within each source. Null and empty texts are
    never sampled, null is treated as a regular source, and duplicate rows are sampled separately. For a
    given config, the result is deterministic regardless of row order and partitioning.
    """
    doc_sizes = _compute_document_sizes(
        docs, monotonically_increasing_id(), id_column, source_column, text_column
    )
    return _assign_draws(doc_sizes, weights, config).select(
        "doc_id", "source", "size", "source_size", "target", "draws"
    )


def compute_source_targets(
    source_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Add a ``target`` word count, proportional to ``weight``, to each ``source`` and ``source_size`` row.

    Any excess over a source's ``max_epochs`` cap is redistributed to the others by weight until none exceeds
    its cap. If all are capped, the mix is smaller than requested. A source's positive, finite weights are
    summed, and a source with none gets a target of zero.
    """
    weight = col("weight")
    cap = col("source_size") * float(config.max_epochs)
    raw_weights = weights.select(
        get_column(weights, "source").alias("source"),
        get_column(weights, "weight").cast("double").alias("weight"),
    )
    valid_weights = (
        raw_weights.where((weight > 0) & (weight < float("inf")))
        .groupBy("source")
        .agg(F.sum(weight).alias("weight"))
    )
    sources = materialize(
        lookup_join(
            source_sizes, valid_weights, ["source"], "left", null_safe=True
        ).fillna({"weight": 0.0})
    )

    # Water-filling: words per unit of weight only increase as the excess from capped sources is redistributed.
    words_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = words_per_weight * weight < cap
        total_words, capped_words, uncapped_weight, n_uncapped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_uncapped, 0.0).otherwise(cap)),
            F.sum(when(is_uncapped, weight)),
            count_if(is_uncapped),
        ).first()
        if not uncapped_weight or n_uncapped == prev_n_uncapped:
            return sources.select(
                "source",
                "source_size",
                least(words_per_weight * weight, cap).alias("target"),
            )
        words_per_weight = max(
            words_per_weight,
            (config.scale * total_words - capped_words) / uncapped_weight,
        )
        prev_n_uncapped = n_uncapped


def _compute_document_sizes(
    docs: DataFrame,
    row_no: Column,
    id_column: str,
    source_column: str,
    text_column: str,
) -> DataFrame:
    doc_id = get_column(docs, id_column)
    text = text_or_empty(docs, text_column)
    return materialize(
        docs.select(
            row_no.alias("row_no"),
            doc_id.alias("doc_id"),
            get_column(docs, source_column).alias("source"),
            regexp_count(text, lit(_WORD)).cast("long").alias("size"),
            xxhash64(doc_id, text).alias("content"),
        )
    )


def _assign_draws(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = compute_source_targets(materialize(source_sizes), weights, config)
    epochs = least(col("target") / col("source_size"), lit(float(config.max_epochs)))
    rows = lookup_join(
        doc_sizes, targets, ["source"], "inner", null_safe=True
    ).withColumns(
        {
            "expected": when(col("size") > 0, epochs).otherwise(0).cast(_COPIES_TYPE),
            "lot": xxhash64(lit(config.seed), "content"),
        }
    )
    ordered = OrderedGroups.spread(rows, ["source"], ["size", "lot", "row_no"])
    prefix_sums = ordered.with_preceding(before=(F.sum, col("expected"))).rows

    random_digits = pmod(xxhash64(lit(config.seed), "source"), lit(10**_DIGITS))
    start = coalesce("before", lit(0)) + (random_digits / 10**_DIGITS).cast(
        _COPIES_TYPE
    )
    prev_draw, last_draw = (
        floor(bound).cast("long") for bound in (start, start + col("expected"))
    )
    return prefix_sums.withColumn(
        "draws",
        when(last_draw > prev_draw, sequence(prev_draw + 1, last_draw)).otherwise(
            array()
        ),
    )
