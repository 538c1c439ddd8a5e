"""Detect the licence of each file in a source tree from its own notice or the nearest licence file.

The full text is searched for notices, which are deduplicated before matching against the templates.
A file without a notice inherits from the nearest ancestor directory with a licence file, resolved by
a join on the ancestors of the distinct directories. Ambiguous cases yield ``NOASSERTION`` and never
fall back to a higher directory. Only DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    inline,
    instr,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lakelevel.llm.batches import get_column, text_or_empty
from lakelevel.llm.license_matching import LAST_RESORT, TemplateIndex, normalise_text
from lakelevel.llm.license_templates import UNKNOWN
from lakelevel.operators.skew import lookup_join
from lakelevel.scratch import materialize, materialize_counted

MIN_SIMILARITY = 0.5

# Matches file names like LICENSE or COPYING, excluding source code extensions.
LICENSE_FILE_NAME = r"(?i)(?:^|/)(?:(?:un)?licen[sc]e|copying)(?:[._-][^/]*)?$(?<!\.(?:c|cc|cpp|cs|go|h|java|js|php|py|rb|rs|sh|ts))"

_COMMENT_BLOCK = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;|%|<!--).*+(?:\r?\n)?)++"
# Don't split a title from the version line below it, or it would match every version equally.
_LINE_BREAK = r"(?:\r\n?+|\n)(?![^\w\n]*+version\b)"
_BEFORE_PARAGRAPH_BREAK = r"(?=\n[^\w\n]*+\n)"


def scan_licenses(
    files: DataFrame,
    templates: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    id_column: str = "doc_id",
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``license``, ``similarity`` and ``inherited_from`` for each file.

    ``templates`` has ``license`` and ``text`` columns and may have multiple rows per licence. Paths are
    slash-separated and start with the repository. A null path or a bare file name has no directory.

    - Candidate passages are lines, comment blocks, paragraphs, and runs of consecutive paragraphs whose
      words are mostly in the template vocabulary. For a licence file, the full text is also a candidate.
    - The highest cosine similarity of at least ``min_similarity`` wins, with ties broken by licence name.
      A passage whose version or restrictions differ from its template's yields ``NOASSERTION``, used only
      if no passage identifies a licence. "All rights reserved" usually precedes a grant, so it ranks last.
    - Licences quote each other, so in a licence file only the first match and overlapping passages count.
      An unmatched licence file is ``NOASSERTION`` with a null similarity, and still blocks inheritance
      from higher directories.
    - Multiple licence files in one directory are combined, e.g. ``Apache-2.0 AND MIT``, with the minimum similarity.

    ``inherited_from`` is the directory that supplied the licence, or null if the file has its own notice.
    If no licence is found, all three result columns are null. Duplicate rows each get the same result.
    """
    path = get_column(files, path_column).cast("string")
    rows = files.select(
        get_column(files, id_column).alias("doc_id"),
        path.alias("path"),
        nullif(regexp_extract(path, r"(?s)^(.*)/", 1), lit("")).alias("directory"),
        coalesce(path.rlike(LICENSE_FILE_NAME), lit(False)).alias("is_license_file"),
        normalise_text(text_or_empty(files, text_column)).alias("text"),
    )
    index = TemplateIndex(templates, min_similarity, typical=rows.sample(0.01, seed=0))
    rows = rows.withColumns(
        {
            "notices": _extract_candidate_notices(index),
            "row_no": monotonically_increasing_id(),
        }
    )
    rows = materialize(rows.drop("text"))

    notices = rows.select("row_no", inline("notices")).withColumn(
        "notice_id", sha2("notice", 256)
    )
    matches, n_matches = materialize_counted(
        index.best_matches(notices.select("notice_id", "notice").distinct())
    )
    matched_notices = lookup_join(
        notices.drop("notice"), matches, ["notice_id"], "inner", n_lookup=n_matches
    )
    file_matches = materialize(_select_best_matches(matched_notices))

    fallback = when(col("is_license_file"), UNKNOWN)
    classified = (
        rows.drop("notices")
        .join(file_matches, "row_no", "left")
        .withColumn("license", coalesce("license", fallback))
    )
    combined_license = struct(
        array_join(sort_array(collect_set("license")), " AND ").alias("license"),
        F.min("similarity").alias("similarity"),
    ).alias("above")
    directory_licenses = (
        classified.where("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(combined_license)
    )
    inherited = _find_nearest_ancestors(
        rows.select("directory").dropna().distinct(), directory_licenses
    )

    should_inherit = col("license").isNull()
    return lookup_join(
        classified, inherited, ["directory"], "left", sample_from=rows
    ).select(
        "doc_id",
        "path",
        coalesce("license", "above.license").alias("license"),
        when(should_inherit, col("above.similarity"))
        .otherwise(col("similarity"))
        .alias("similarity"),
        when(should_inherit, col("ancestor")).alias("inherited_from"),
    )


def _extract_candidate_notices(index: TemplateIndex) -> Column:
    """Extract candidate passages from ``text`` as structs of ``notice``, ``start`` and ``end``.

    ``start`` is 0 unless the file is a licence file.
    """
    text = col("text")
    is_license_file = col("is_license_file")
    paragraphs = split(text, _BEFORE_PARAGRAPH_BREAK)
    # A notice may span several paragraphs. The text is lowercased, so X is a safe delimiter between runs.
    masked = transform(
        paragraphs,
        lambda paragraph: when(index.is_mostly_known(paragraph), paragraph).otherwise(
            "X"
        ),
    )
    passages = concat(
        split(text, _LINE_BREAK),
        regexp_extract_all(text, lit(_COMMENT_BLOCK), 0),
        paragraphs,
        split(array_join(masked, ""), "X+"),
        when(is_license_file, array(text)).otherwise(array()),
    )

    def with_offsets(notice: Column) -> Column:
        start = when(is_license_file, instr(text, notice)).otherwise(0)
        return struct(
            notice.alias("notice"),
            start.alias("start"),
            (start + length(notice)).alias("end"),
        )

    candidates = F.filter(array_distinct(passages), index.may_match)
    return when(index.has_cue(text), transform(candidates, with_offsets))


def _select_best_matches(matched_notices: DataFrame) -> DataFrame:
    """Select the best match per ``row_no`` among those that start before its first licence grant ends."""
    first_end = F.min(when(col("match.tier") < LAST_RESORT, col("end"))).alias(
        "first_end"
    )
    by_row = matched_notices.groupBy("row_no").agg(
        collect_set(struct("match", "start")).alias("found"), first_end
    )
    best = array_min(
        F.filter(
            "found", lambda entry: coalesce(entry.start < col("first_end"), lit(True))
        )
    )
    return by_row.select("row_no", best["match"].alias("best")).selectExpr(
        "row_no", "best.license", "1 - best.distance AS similarity"
    )


def _find_nearest_ancestors(
    directories: DataFrame, directory_licenses: DataFrame
) -> DataFrame:
    """For each ``directory``, find the deepest ``ancestor`` in ``directory_licenses``, including itself."""
    depths = sequence(lit(1), size(split("directory", "/")))
    ancestors = directories.withColumn("depth", explode(depths))
    ancestors = ancestors.withColumn(
        "ancestor", expr("substring_index(directory, '/', depth)")
    )
    licensed = lookup_join(ancestors, directory_licenses, ["ancestor"], "inner")
    nearest = licensed.groupBy("directory").agg(
        max_by(struct("ancestor", "above"), "depth").alias("nearest")
    )
    return nearest.select("directory", "nearest.*")
