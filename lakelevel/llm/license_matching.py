"""Match passages against licence templates by cosine similarity of sparse TF-IDF vectors.

Terms are unigrams and bigrams. Document frequency is counted per licence, so a licence with many
templates does not down-weight its own name. Out-of-vocabulary terms get the maximum IDF. A passage's
squared TF norm is computed within its row, and only potentially in-vocabulary terms are joined to the templates.

Three prefilters prune nearly all passages before that join. Each is an upper bound on the cosine
derived from the templates, so none causes false negatives. Only DataFrame expressions are used.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    expr,
    forall,
    get,
    inline,
    length,
    lit,
    log,
    lower,
    min_by,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    sqrt,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lakelevel.llm.batches import get_column, text_or_empty
from lakelevel.llm.license_templates import PROPRIETARY, UNKNOWN
from lakelevel.operators.skew import lookup_join
from lakelevel.scratch import materialize

# The vocabulary and cue terms are embedded in the query plan, so larger sets are rejected.
MAX_TEMPLATE_TERMS = 200_000

# Match priority: a lower tier always outranks a higher one.
NAMED, RESEMBLING, LAST_RESORT = range(3)

_WORD = r"[\p{L}\p{N}]++(?:\.\p{N}++)*+"

# The major version is a single digit, and 2.0 is normalised to 2.
_VERSION = r"(\d(?:\.[1-9]\d*+)?+)(?:\.0)?+(?!\.?\d)"

# Keywords that distinguish variants of an otherwise similar licence.
_RESTRICTIONS = r"\b(?:nc\b|nd\b|sa\b|non-?commercial|no-?deriv|share-?alike|affero|lesser|library(?=\W+general))"

# Round similarities so that ties do not depend on floating-point summation order.
_DECIMAL_PLACES = 9


def normalise_text(text: Column) -> Column:
    """Lowercase the text and standardise the spelling of "licence" to "license"."""
    return replace(lower(text), lit("licence"), lit("license"))


class TemplateIndex:
    """An inverted index of ``templates`` (``license``, ``text``), built for one similarity threshold.

    ``typical`` is a sample of files with a ``text`` column. It is used to choose rare terms as cues for
    prefiltering, so it affects performance but never the results.
    """

    def __init__(self, templates: DataFrame, min_similarity: float, typical: DataFrame):
        self._min_similarity = min_similarity
        self._min_share = max(min_similarity - 10**-_DECIMAL_PLACES, 0) ** 2
        texts = templates.select(
            get_column(templates, "license").alias("license"),
            normalise_text(text_or_empty(templates, "text")).alias("text"),
        )
        texts = texts.dropna().distinct()
        self._n_licenses = texts.select("license").distinct().count()

        template = struct(
            "license",
            xxhash64("text").alias("wording"),
            get(_extract_versions(col("text")), 0).alias("version"),
            _extract_restrictions(col("text")).alias("restrictions"),
            (size(_extract_words(col("text"))) == 1).alias("is_one_word"),
        )
        terms = texts.withColumns({"template": template, "terms": _terms(col("text"))})
        terms = terms.select("template", inline("terms"))
        doc_freq = size(
            collect_set("template.license").over(Window.partitionBy("term"))
        )
        weight = col("tf") * col("idf")
        unit_weight = weight / sqrt(
            F.sum(weight**2).over(Window.partitionBy("template"))
        )
        postings = materialize(
            terms.withColumn("idf", self._idf(doc_freq)).withColumn("unit", unit_weight)
        )

        self._known = list(
            map(lit, _collect_sorted_terms(postings.where(~col("term").contains(" "))))
        )
        self._cues = "(?<![a-z])" + _build_trie_pattern(
            _collect_sorted_terms(self._cue_terms(postings, typical))
        )
        posting_list = collect_list(struct("template", "unit")).alias("postings")
        self._terms = materialize(postings.groupBy("term", "idf").agg(posting_list))

    def has_cue(self, text: Column) -> Column:
        """Check whether the text contains a cue term. Without one, no passage in it can match."""
        return text.rlike(self._cues)

    def is_mostly_known(self, text: Column) -> Column:
        """Check whether at least half of the text's words are in the template vocabulary."""
        votes = transform(
            _extract_words(text),
            lambda word: when(self._is_known(word), 1).otherwise(-1),
        )
        return aggregate(votes, lit(0), lambda acc, vote: acc + vote) >= 0

    def may_match(self, passage: Column) -> Column:
        """Return false if a passage has no cue term or too many unknown words to reach the threshold.

        k known words give at most 2k - 1 known terms, and a squared sublinear TF is at most 4 / e
        times the raw count. u distinct unknown words give at least 2u - 1 distinct unknown terms.
        """

        def can_reach_threshold(words: Column) -> Column:
            def check_upper_bound(unknown_words: Column) -> Column:
                max_known_squares = (
                    4 / math.e * (2 * (size(words) - size(unknown_words)) - 1)
                )
                return max_known_squares >= self._min_share * (
                    max_known_squares + 2 * size(array_distinct(unknown_words)) - 1
                )

            return _evaluate_once(
                F.filter(words, lambda word: ~self._is_known(word)), check_upper_bound
            )

        return self.has_cue(passage) & _evaluate_once(
            _extract_words(passage), can_reach_threshold
        )

    def best_matches(self, notices: DataFrame) -> DataFrame:
        """Return the best ``match`` (``tier``, ``distance``, ``license``) per ``notice_id`` with a matching ``notice``.

        A match must meet the similarity threshold and share a bigram, unless the template is a single word.
        The closest template's licence is reported only if the notice has its version and exactly the same
        restrictions. Otherwise the tier is ``RESEMBLING`` and the licence is unknown.
        """

        def sum_squared_tf(terms: Column) -> Column:
            return aggregate(terms, lit(0.0), lambda acc, entry: acc + entry.tf**2)

        features = notices.withColumn("terms", _terms(col("notice"))).select(
            "notice_id",
            _extract_versions(col("notice")).alias("versions"),
            _extract_restrictions(col("notice")).alias("restrictions"),
            sum_squared_tf(col("terms")).alias("squares"),
            F.filter("terms", self._may_be_known).alias("known"),
        )
        can_reach_threshold = sum_squared_tf(col("known")) >= self._min_share * col(
            "squares"
        )
        features = materialize(
            features.withColumn("known", when(can_reach_threshold, col("known")))
        )
        shared_terms = lookup_join(
            features.select("notice_id", inline("known")),
            self._terms,
            ["term"],
            "inner",
        )

        max_idf = self._idf(lit(1))
        norm_excess = col("tf") ** 2 * (max_idf**2 - col("idf") ** 2)
        norm_corrections = shared_terms.groupBy("notice_id").agg(
            F.sum(norm_excess).alias("less")
        )
        dot_products = (
            shared_terms.select("*", inline("postings"))
            .groupBy("notice_id", "template")
            .agg(
                expr("sum(tf * idf * unit) AS dot"),
                bool_or(col("term").contains(" ")).alias("shares_pair"),
            )
        )
        cosine = F.round(
            col("dot") / sqrt(max_idf**2 * col("squares") - col("less")),
            _DECIMAL_PLACES,
        )
        candidates = dot_products.join(norm_corrections, "notice_id").join(
            features.drop("known"), "notice_id"
        )
        candidates = candidates.where(
            (cosine >= self._min_similarity)
            & expr("shares_pair OR template.is_one_word")
        )

        is_same_variant = expr(
            "restrictions = template.restrictions AND array_contains(versions, template.version) IS NOT FALSE"
        )
        license_id = when(is_same_variant, col("template.license")).otherwise(UNKNOWN)
        tier = (
            when(license_id == UNKNOWN, RESEMBLING)
            .when(license_id == PROPRIETARY, LAST_RESORT)
            .otherwise(NAMED)
        )
        match = struct(
            tier.alias("tier"),
            (1 - cosine).alias("distance"),
            license_id.alias("license"),
        )
        best_match = min_by(match, struct(tier == LAST_RESORT, -cosine, match))
        return candidates.groupBy("notice_id").agg(best_match.alias("match"))

    def _cue_terms(self, postings: DataFrame, typical: DataFrame) -> DataFrame:
        """Select each template's cue terms: the less frequent of two sets that every match must intersect.

        One set is all its bigrams. The other is its rarest terms, taken until the rest cannot reach the threshold.
        """
        sample_terms = materialize(
            typical.select(
                F.filter(_terms(col("text")), self._may_be_known).alias("known")
            )
        )
        counts = sample_terms.select(inline("known")).groupBy("term").count()
        frequency_window = Window.partitionBy("template").orderBy(
            desc("count"), length("term"), "term"
        )
        cue_flags = {
            "is_pair": col("term").contains(" ") | col("template.is_one_word"),
            "is_needed": F.sum(col("unit") ** 2).over(frequency_window)
            >= self._min_share,
        }
        terms = (
            postings.join(counts, "term", "left")
            .fillna({"count": 0})
            .withColumns(cue_flags)
        )
        extra_bigram_cost = expr(
            "sum(count * (int(is_pair) - int(is_needed))) OVER (PARTITION BY template)"
        )
        return terms.withColumn("by_pairs", extra_bigram_cost <= 0).where(
            "if(by_pairs, is_pair, is_needed)"
        )

    def _may_be_known(self, entry: Column) -> Column:
        return forall(
            array(*(substring_index(entry.term, " ", end) for end in (1, -1))),
            self._is_known,
        )

    def _is_known(self, word: Column) -> Column:
        return word.isin(self._known)

    def _idf(self, doc_freq: Column) -> Column:
        return log((1 + self._n_licenses) / (1 + doc_freq)) + 1


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _terms(text: Column) -> Column:
    """Return each distinct ``term`` with its sublinear frequency ``tf``, by run-length encoding the sorted terms."""

    def build_sorted_terms(words: Column) -> Column:
        bigrams = zip_with(
            words, F.slice(words, 2, size(words)), lambda a, b: concat(a, lit(" "), b)
        )
        return sort_array(concat(words, array_compact(bigrams)))

    def compute_frequencies(terms: Column) -> Column:
        def encode_runs(starts: Column) -> Column:
            return zip_with(starts, F.slice(starts, 2, size(starts)), encode_run)

        def encode_run(start: Column, next_start: Column) -> Column:
            count = coalesce(next_start, size(terms)) - start
            return struct(get(terms, start).alias("term"), (1 + log(count)).alias("tf"))

        run_starts = transform(
            terms, lambda term, i: when(~term.eqNullSafe(get(terms, i - 1)), i)
        )
        return _evaluate_once(array_compact(run_starts), encode_runs)

    return _evaluate_once(
        _evaluate_once(_extract_words(text), build_sorted_terms), compute_frequencies
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without Spark re-evaluating ``value`` for each element a lambda in ``func`` visits."""
    return transform(array(value), func)[0]


def _extract_versions(text: Column) -> Column:
    """Extract the first explicitly labelled version, falling back to all version-like numbers."""
    labelled = regexp_extract_all(text, lit(rf"\bversion\W*+{_VERSION}"), 1)
    unlabelled = regexp_extract_all(
        text, lit(rf"(?<![a-uw-z\d])(?<!\d\.){_VERSION}"), 1
    )
    return when(size(labelled) > 0, F.slice(labelled, 1, 1)).otherwise(
        array_distinct(unlabelled)
    )


def _extract_restrictions(text: Column) -> Column:
    keywords = transform(
        regexp_extract_all(text, lit(_RESTRICTIONS), 0),
        lambda word: replace(word, lit("-")),
    )
    return sort_array(array_distinct(keywords))


def _collect_sorted_terms(postings: DataFrame) -> list[str]:
    rows = postings.select("term").distinct().take(MAX_TEMPLATE_TERMS + 1)
    if len(rows) > MAX_TEMPLATE_TERMS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_TERMS} different terms"
        )
    return sorted(term for (term,) in rows)


def _build_trie_pattern(terms: list[str], depth: int = 4) -> str:
    """Build a regex matching a superset of ``terms``, which must be sorted. It branches on prefixes for speed."""

    def to_pattern(text: str) -> str:
        return r"[^\p{L}\p{N}]*+".join(map(re.escape, text.split(" ")))

    if depth == 0 or len(terms) == 1:
        branches = [to_pattern(term) + "(?!(?<=[a-z])[a-z])" for term in terms]
    else:
        by_prefix = groupby(terms, lambda term: term[:1])
        branches = [
            to_pattern(prefix)
            + _build_trie_pattern([term[1:] for term in group], depth - 1)
            for prefix, group in by_prefix
        ]
    return f"(?:{'|'.join(branches)})" if branches else "(?!)"
