"""Credential scanning that distinguishes live secrets from widely copied examples.

A key that appears under many owners comes from a tutorial or test suite, while a high-entropy key
with a single owner is probably real. Each candidate's distinct repositories and owners are therefore
counted across the whole corpus. Only hashes of the candidates are shuffled, stored or returned.

Implemented entirely with DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from lakelevel.llm.batches import get_column, text_or_empty
from lakelevel.operators.skew import lookup_join
from lakelevel.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A Java regex that ends in its only capturing group, the secret. Secrets under ``min_length`` are dropped.

    Matches of ``base`` rules are always reported; matches of other rules are reported only if ``live``.
    """

    kind: str
    pattern: str
    min_length: int
    base: bool = False


RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        True,
    ),
    SecretRule("access", r"(AKIA[A-Z0-9]{16,})", 20, True),
    SecretRule("hex", r"([0-9a-f]{24,})", 24, True),
    # Token prefixes used by well-known services.
    SecretRule(
        "service",
        r"\b((?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|npm_|hf_)[\w-]{16,})",
        20,
    ),
    SecretRule("web_token", r"(?<![\w-])(eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+)", 29),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 6),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])",
        64,
    ),
    SecretRule("bearer", r"(?i:bearer)\x20++([\w.~+/-]++=*+)", 20),
)

# Words and character sequences commonly used as placeholders for secrets.
PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|your_?|redacted|password|x{5}|0{6}|123456|abcdef"


@dataclass(frozen=True)
class CandidateThresholds:
    """Thresholds for classifying a candidate as ``copied`` (owners, repositories) or ``placeholder`` (entropy)."""

    many_owners: int = 3
    many_repositories: int = 20
    min_bits_per_character: float = 2.5


def scan_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    thresholds: CandidateThresholds = CandidateThresholds(),
    rules: tuple[SecretRule, ...] = RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``secrets``, sorted by start offset and then by order in ``rules``.

    Each secret has ``start`` and ``end`` (code points, end exclusive), ``match_start`` (the start of the
    full regex match, such as the variable name in an assignment), ``kind``, ``base``, ``sha256``,
    ``n_repositories``, ``n_owners`` and a ``verdict``:

    - ``copied``: has at least ``many_owners`` owners, or multiple owners and at least ``many_repositories``;
    - ``placeholder``: not copied, but matches a common placeholder or has low entropy;
    - ``live``: everything else, regardless of how often its owner repeats it.

    Each rule finds leftmost, non-overlapping matches independently of the other rules. Null and empty
    texts have no secrets. All null owners count as one, as do an owner's null repositories.
    """
    text = text_or_empty(docs, text_column)
    rule_matches = [
        _find_matches(text, rule, rule_no, thresholds)
        for rule_no, rule in enumerate(rules)
    ]
    scanned = docs.select(
        get_column(docs, id_column).alias("doc_id"),
        repository.alias("repository"),
        owner.alias("owner"),
        concat(*rule_matches).alias("matches"),
    )
    scanned = materialize(scanned.withColumn("row_no", monotonically_increasing_id()))
    matches = scanned.select("row_no", "repository", "owner", inline("matches"))

    per_owner = (
        matches.where("long_enough")
        .groupBy("sha256", "owner", "repository")
        .agg(lit(1))
    )
    per_owner = per_owner.groupBy("sha256", "owner").agg(
        count("*").alias("n_repositories")
    )
    usage_counts = per_owner.groupBy("sha256").agg(
        F.sum("n_repositories").alias("n_repositories"), count("*").alias("n_owners")
    )

    match_window = Window.partitionBy("row_no").orderBy("rule_no", "match_no")
    cumulative_window = match_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    candidates = matches.withColumn(
        "end", F.sum("advance").over(cumulative_window)
    ).where("long_enough")
    classified = lookup_join(
        candidates,
        usage_counts,
        ["sha256"],
        "inner",
        sample_from=matches.where("long_enough"),
    )
    n_owners = col("n_owners")
    is_copied = (n_owners >= thresholds.many_owners) | (
        (n_owners > 1) & (col("n_repositories") >= thresholds.many_repositories)
    )
    classified = classified.withColumns(
        {
            "start": col("end") - col("length"),
            "match_start": col("end") - col("match_length"),
            "kind": lit([rule.kind for rule in rules])[col("rule_no")],
            "base": lit([rule.base for rule in rules])[col("rule_no")],
            "verdict": when(is_copied, "copied")
            .when(col("random"), "live")
            .otherwise("placeholder"),
        }
    )
    secret = struct(
        "start",
        "rule_no",
        "end",
        "kind",
        "base",
        "sha256",
        "n_repositories",
        "n_owners",
        "verdict",
        "match_start",
    )
    secrets = transform(
        sort_array(collect_list(secret)), lambda entry: entry.dropFields("rule_no")
    )
    findings = (
        classified.where("base OR verdict = 'live'")
        .groupBy("row_no")
        .agg(secrets.alias("secrets"))
    )
    return scanned.join(findings, "row_no", "left").select(
        "doc_id", coalesce("secrets", array()).alias("secrets")
    )


def _find_matches(
    text: Column, rule: SecretRule, rule_no: int, thresholds: CandidateThresholds
) -> Column:
    """Return a rule's matches, each with ``advance``, the distance from the previous match's end to its own.

    Spark does not expose match offsets. Extending each match back to the previous one yields contiguous
    segments, so end offsets are cumulative sums of segment lengths. A final sentinel entry resets the
    sum for the next rule.
    """
    segment_pattern = lit(rf"\G(?s:.*?)({rule.pattern})")
    segments, full_matches, values = (
        regexp_extract_all(text, segment_pattern, group) for group in (0, 1, 2)
    )

    def build_entry(
        match_no: Column, advance: Column, full_match: Column, value: Column
    ) -> Column:
        looks_random = ~value.rlike(PLACEHOLDER_PATTERN) & (
            _entropy(value) >= thresholds.min_bits_per_character
        )
        return struct(
            lit(rule_no).alias("rule_no"),
            match_no.alias("match_no"),
            advance.cast("long").alias("advance"),
            length(full_match).alias("match_length"),
            length(value).alias("length"),
            (length(value) >= max(rule.min_length, 1)).alias("long_enough"),
            sha2(value, 256).alias("sha256"),
            looks_random.alias("random"),
        )

    def append_sentinel(matches: Column) -> Column:
        total_advance = aggregate(
            matches, lit(0).cast("long"), lambda acc, match: acc + match.advance
        )
        return concat(
            matches, array(build_entry(size(matches), -total_advance, lit(""), lit("")))
        )

    parts = arrays_zip(
        segments.alias("tile"), full_matches.alias("whole"), values.alias("value")
    )
    matches = transform(
        parts,
        lambda part, index: build_entry(
            index, length(part.tile), part.whole, part.value
        ),
    )
    return when(
        text.rlike(rule.pattern), transform(array(matches), append_sentinel)[0]
    ).otherwise(array())


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy of a string in bits per character."""

    def probability(character: Column) -> Column:
        return 1 - length(replace(value, character)) / length(value)

    characters = array_distinct(regexp_extract_all(value, lit("(?s)."), 0))
    return aggregate(
        characters,
        lit(0.0),
        lambda acc, character: acc
        - probability(character) * log2(probability(character)),
    )
