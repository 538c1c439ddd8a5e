"""Queries that run the operators with production settings on the tables in a data directory.

Each query takes ``(spark, data_dir)``. The directory contains the Parquet table ``documents`` and, for
some queries, ``labels``, ``benchmark`` or ``pages``. The two queries that need extra columns (file paths
and updated text) take a DataFrame instead. Large outputs are reported as digests.
"""

from __future__ import annotations

import logging
import os
import secrets
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat,
    concat_ws,
    crc32,
    get,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from lakelevel.llm import (
    alignment,
    bpe,
    byte_tokenizers,
    decontamination,
    html_text,
    license_templates,
    licenses,
    manifest,
    mixing,
    pseudonyms,
    quality,
    secret_scan,
    simhash,
    suffix_tree,
    text_encoders,
    token_store,
)
from lakelevel.operators.ordering import OrderedGroups
from lakelevel.scratch import materialize, new_scratch_path

PSEUDONYM_KEY_SETTING = "spark.lakelevel.pseudonyms.secret"
END_OF_DOCUMENT = 2
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = mixing.MixConfig(scale=1.5, max_epochs=2)

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_byte_pair_codec(tokenizer_dir: str | None = None) -> bpe.BytePairCodec:
    """Load the 50,256-token byte-level BPE vocabulary from ``tokenizer_dir`` or TOKENIZER_DIR."""
    return bpe.BytePairCodec.from_file(
        _tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the key from the session config, falling back to a random key scoped to the application."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    return key.encode() if key else _random_key(spark.conf.get("spark.app.id"))


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str, copy_share: float | None = None
) -> np.ndarray:
    """Fit the quality model on ``docs``, using those with ``quality = 1`` in ``labels`` as the trusted set."""
    trusted_ids = (
        read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    )
    return quality.fit_log_ratios(docs, trusted_ids, copy_share=copy_share)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"),
        load_byte_pair_codec(),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on a 6/7 split; rows with a null id go in the training set."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = suffix_tree.train_model(docs.where(~held_out))
    return suffix_tree.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII pseudonymised, along with the replacement spans."""
    rewritten = pseudonyms.pseudonymise(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    return rewritten.select(
        "doc_id",
        "text",
        _array_size("pii").alias("n_replaced"),
        _format_spans(col("pii")).alias("spans"),
    )


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for secrets. ``source`` is the repository; the part before its first slash is the owner.

    Spans from base rules cover the full match, so an assignment's span starts at the variable name.
    """
    docs = read_table(spark, data_dir, "documents")
    scanned = secret_scan.scan_secrets(
        docs, repository=col("source"), owner=substring_index("source", "/", 1)
    )

    def filter_secrets(field: str, value: object) -> Column:
        return F.filter("secrets", lambda secret: secret[field] == value)

    return scanned.select(
        "doc_id",
        *[
            _array_size(filter_secrets("kind", kind)).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ],
        sha2(_format_spans(_secret_spans(filter_secrets("base", True))), 256).alias(
            "base_sha256"
        ),
        _format_spans(_secret_spans(col("secrets"))).alias("spans"),
        *[
            _array_size(filter_secrets("verdict", verdict)).alias(f"n_{verdict}")
            for verdict in ("live", "copied", "placeholder")
        ],
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the benchmark items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store in the shared scratch directory, then read it back and summarise it."""
    encoder = text_encoders.WordEncoder(
        _tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT
    )
    store_path = new_scratch_path(spark, "tokens")
    token_store.write_token_store(
        read_table(spark, data_dir, "documents"), store_path, encoder
    )
    stored = token_store.read_token_store(spark, store_path)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality metrics, score and pass/fail flags for each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.evaluate_quality(
        docs, fit_quality_model(spark, docs, data_dir)
    ).drop("text")


def detect_file_licenses(files: DataFrame) -> DataFrame:
    """Detect the declared or inherited licence of each document with a ``path``, using the standard templates."""
    return licenses.scan_licenses(
        files, license_templates.standard_templates(files.sparkSession)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text from each page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the alignment links by frequency."""
    aligned = alignment.align_tokens(
        read_table(spark, data_dir, "documents"),
        byte_tokenizers.ByteLevelTokenizer(_tokenizer_file("byte_bpe_50k.json")),
        byte_tokenizers.SentencePieceTokenizer(_tokenizer_file("piece_bpe_32k.model")),
    )
    digest = (
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    summary_columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    scored = alignment.score_links(aligned.select(*summary_columns, digest, "links"))
    return scored.select(*summary_columns, "n_best", "count_sum", "groups_sha256")


def audit_manifest(docs: DataFrame, new_text_column: str) -> DataFrame:
    """Build the manifest of ``docs`` by language, then verify each row using the text in ``new_text_column``."""
    new_leaf = manifest.leaf_digest(
        [col(new_text_column if name == "text" else name) for name in MANIFEST_FIELDS]
    )
    manifest_df = manifest.build_manifest(
        docs, MANIFEST_FIELDS, carry={"later_leaf": new_leaf}
    )
    siblings = array_join(
        transform("witness", lambda step: concat(step.before, step.after)), ""
    )
    return manifest.verify(manifest_df, col("later_leaf")).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, cycling weights 5, 2, 1 over the sources sorted by name (nulls last)."""
    docs = read_table(spark, data_dir, "documents")
    sources = materialize(
        docs.selectExpr("0 AS corpus", "source IS NULL AS unnamed", "source").distinct()
    )
    ordered_sources = OrderedGroups.of(
        sources, ["corpus"], ["unnamed", "source"], sample_from=sources
    )
    ranked = ordered_sources.with_preceding(rank=(F.sum, lit(1))).rows.fillna(
        {"rank": 0}
    )
    weight = get(
        lit(list(SOURCE_WEIGHTS)), (col("rank") % len(SOURCE_WEIGHTS)).cast("int")
    )
    return mixing.sample_documents(
        docs, ranked.select("source", weight.alias("weight")), MIX_CONFIG
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * _array_size("draws")).alias("taken"),
        _array_size("draws").alias("copies"),
    )


@cache
def _random_key(app_id: str) -> bytes:
    log.warning(
        "%s is not set, so pseudonyms are linked only within %s",
        PSEUDONYM_KEY_SETTING,
        app_id,
    )
    return secrets.token_bytes(32)


def _tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _array_size(column: str | Column) -> Column:
    return size(column).cast("long")


def _secret_spans(findings: Column) -> Column:
    kinds = lit([rule.kind for rule in secret_scan.RULES])

    def to_span(secret: Column) -> Column:
        return struct(
            when(secret.base, secret.match_start)
            .otherwise(secret.start)
            .alias("start"),
            array_position(kinds, secret.kind).alias("rule_no"),
            secret.end.alias("end"),
            secret.kind.alias("kind"),
        )

    return sort_array(transform(findings, to_span))


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
