"""Predict which lake rows are likely to be corrected at the source, so they can be rechecked first.

Each row is described by coarse features of its values, such as a null flag, an order of magnitude
or a frequent string, and by whether the lake has other versions of its key. Rows with identical
features are aggregated into one weighted example, so iterative training runs on a small table
regardless of the lake's size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    ceil,
    col,
    concat,
    lit,
    log,
    signum,
    trim,
    when,
)
from pyspark.sql.types import BooleanType, NumericType, StringType

from lakelevel.functions.equality import digest, all_not_null
from lakelevel.functions.names import (
    Keys,
    column,
    columns,
    other_columns,
    resolve_column_name,
    resolve_keys,
)
from lakelevel.operators.compare import align_tables, union_all
from lakelevel.operators.sketches import find_hot_values
from lakelevel.operators.skew import lookup_join
from lakelevel.reports.reconcile import count_row_copies
from lakelevel.scratch import materialize, scratch_scope

LABEL = "is_stale"
VERSION_COLUMNS = ["has_other_versions", "is_superseded"]

# Minimum fraction of training rows a string value must appear in to become a feature.
_COMMON_TEXT_SHARE = 0.002


def build_labelled_examples(
    source: DataFrame, lake: DataFrame, keys: Keys, change_column: str
) -> DataFrame:
    """Return the distinct lake rows whose fully non-null key is in the source, labelled with ``is_stale``.

    A row is stale if the source has no identical row. ``has_other_versions`` and ``is_superseded``
    describe other rows with the same key and are derived from the lake only.
    """
    keys, changed_at = resolve_keys(source, keys), column(
        resolve_column_name(source, change_column)
    )
    source, lake = (df.where(all_not_null(keys)) for df in align_tables(source, lake))
    key_dfs = [
        source.select(*columns(keys), lit(True).alias("__in_source")),
        lake.select(
            *columns(keys),
            digest(lake).alias("__digest"),
            changed_at.alias("__changed"),
        ),
    ]
    key_stats = (
        union_all(key_dfs)
        .groupBy(*columns(keys))
        .agg(
            bool_or("__in_source").alias("__in_source"),
            (F.min("__digest") != F.max("__digest")).alias("has_other_versions"),
            F.max("__changed").alias("__newest"),
        )
        .where("__in_source")
    )
    lake_rows = count_row_copies(source, lake).where(col("lake_copies") > 0)
    return lookup_join(lake_rows, key_stats, keys, "inner", sample_from=lake).select(
        *columns(source.columns),
        "has_other_versions",
        (changed_at < col("__newest")).alias("is_superseded"),
        (col("source_copies") == 0).alias(LABEL),
    )


@scratch_scope()
def train_staleness_model(examples: DataFrame, keys: Keys, path: str) -> None:
    """Fit a logistic regression to labelled examples and save it to ``path``, which must not exist."""
    input_columns = other_columns(examples, [*resolve_keys(examples, keys), LABEL])
    features = _extract_features(
        examples, input_columns, _find_common_texts(examples, input_columns)
    )
    aliases = [f"trait{i}" for i in range(len(features))]
    feature_counts = (
        examples.select(column(LABEL).cast("double"), *features.values())
        .toDF("label", *aliases)
        .groupBy("label", *aliases)
        .count()
        .select(
            _format_features(dict(zip(features, columns(aliases)))).alias("traits"),
            "label",
            "count",
        )
    )
    # Add one placeholder example per class so the fit is well defined even if a class is missing.
    placeholders = examples.sparkSession.range(2, numPartitions=1).select(
        array(lit("blank")), col("id").cast("double"), lit(1)
    )
    training_df = materialize(
        feature_counts.union(placeholders).sortWithinPartitions("label", "traits")
    )
    vectorizer = CountVectorizer(inputCol="traits", outputCol="features").fit(
        training_df
    )
    classifier = LogisticRegression(
        weightCol="count", regParam=1e-4, standardization=False, maxIter=25, tol=1e-4
    ).fit(vectorizer.transform(training_df))
    PipelineModel([vectorizer, classifier]).save(path)


def score_staleness(examples: DataFrame, path: str) -> DataFrame:
    """Add ``score``, the saved model's probability that a row is stale. The label column is ignored."""
    features = _format_features(
        _extract_features(examples, other_columns(examples, [LABEL]))
    )
    scored = PipelineModel.load(path).transform(examples.withColumn("traits", features))
    score = vector_to_array(col("probability"))[1]
    return scored.select(*columns(examples.columns), score.alias("score"))


def _find_common_texts(
    examples: DataFrame, column_names: Sequence[str]
) -> Mapping[str, list[str]]:
    string_columns = [
        name
        for name in column_names
        if isinstance(examples.schema[name].dataType, StringType)
    ]
    common_texts = defaultdict(list)
    for row in (
        find_hot_values(examples, string_columns, _COMMON_TEXT_SHARE).collect()
        if string_columns
        else []
    ):
        common_texts[row.column_name].append(row.value_text)
    return common_texts


def _extract_features(
    examples: DataFrame,
    column_names: Sequence[str],
    common_texts: Mapping[str, list[str]] | None = None,
) -> dict[str, Column]:
    """Return coarse features by name. Training keeps only frequent strings; the model ignores all others."""
    features = {}
    for name in column_names:
        value = column(name)
        data_type = examples.schema[name].dataType
        features[f"{name} missing"] = when(value.isNull(), True)
        if isinstance(data_type, NumericType):
            number = value.cast("double")
            features[f"{name} magnitude"] = signum(number) * ceil(
                log(4.0, F.abs(number) + 1)
            )
        elif isinstance(data_type, BooleanType):
            features[name] = value
        elif isinstance(data_type, StringType):
            features[f"{name} padded"] = value != trim(value)
            features[name] = (
                value
                if common_texts is None
                else when(value.isin(common_texts[name]), value)
            )
    return features


def _format_features(features: Mapping[str, Column]) -> Column:
    """Format the non-null features as an array of ``name=value`` strings."""
    return array_compact(
        array(
            *[
                concat(lit(f"{name}="), value.cast("string"))
                for name, value in features.items()
            ]
        )
    )
