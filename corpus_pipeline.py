"""Pipeline from raw documents to token ids: filter, deduplicate, decontaminate, pseudonymise, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark``
tables. Every stage except the last preserves its input columns. Handling of null, empty and
duplicate rows is documented on the operator that each stage calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, try_add
from pyspark.sql.types import NumericType

from lakelevel.llm import bpe, decontamination, pseudonyms, quality, queries, simhash
from lakelevel.scratch import remove_scratch_folder, new_scratch_path, scratch_scope

DUPLICATE_SHARE_THRESHOLD = 1e-4


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null or empty, fail the quality rules, or do not resemble the trusted set.

    Duplicates are down-weighted because the next stage handles them: duplication alone does not drop a clean text.
    """
    return quality.drop_low_quality(
        docs, queries.fit_quality_model(spark, docs, sf_dir, DUPLICATE_SHARE_THRESHOLD)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that shares ten consecutive words, or a whole item, with the benchmark."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII in every text, and adjust a numeric ``n_chars`` column by the change in length."""
    pseudonymised_df = pseudonyms.pseudonymise(
        docs.select(struct("*").alias("row"), "text"), queries.get_pseudonym_key(spark)
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns and isinstance(
        count_type := docs.schema["n_chars"].dataType, NumericType
    ):
        length_delta = coalesce(length("text") - length("row.text"), lit(0))
        row = row.withField(
            "n_chars", try_add("row.n_chars", length_delta).try_cast(count_type)
        )
    return pseudonymised_df.select(row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed ``token_ids`` and flag whether they decode to the original text."""
    encoded_df = bpe.encode(
        docs.select("doc_id", "text"), queries.load_byte_pair_codec(), round_trip=True
    )
    round_trip_ok = col("decoded") == coalesce("text", lit("")).cast("binary")
    return encoded_df.select(
        "doc_id", "n_tokens", "token_ids", round_trip_ok.alias("decodes_to_text")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", pseudonymise),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch folder.

    Once a stage's output is written, its intermediate data and the previous stage's output are deleted.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope():
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(output_path)
        if previous_path is not None:
            remove_scratch_folder(spark, previous_path)
        docs = spark.read.schema(result_df.schema).parquet(output_path)
        previous_path = output_path
    return docs
