"""Test reading and parsing text exports. The malformed lines are synthetic test data."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql.types import StructType

from lakelevel.jobs.quarantine import load_dump
from lakelevel.sources.dumps import LINE_SCHEMA, DumpFormat, read_dump_lines
from lakelevel.streaming.running import override_session_conf
from tests.support import to_multiset, collect_rows


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    files = {
        "big.txt": [f"{n}|x" if n % 9 else "" for n in range(1, 2001)],
        "small.txt": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 1500,
        "spark.sql.files.openCostInBytes": 1,
    }
    with override_session_conf(spark, small_split_conf):
        actual = collect_rows(read_dump_lines(spark, str(tmp_path)))
    assert to_multiset(
        (path.rpartition("/")[2], line_no, line) for path, line_no, line in actual
    ) == to_multiset(
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    )


def test_parses_valid_lines_and_quarantines_malformed_lines_verbatim(
    spark, frame, workspace
):
    schema = StructType.fromDDL("d date, price decimal(4,2), x double, ok boolean")
    dump_format = DumpFormat(schema, separator=".;")
    bad_value_lines = [
        "2019-02-29.;.;.;",
        ".;1.005.;.;",
        ".;100.00.;.;",
        ".;.;NaN.;",
        ".;.;.;yes",
        "D.;X.;Y.;Z",
    ]
    lines = [
        "D.;PRICE.;X.;OK",
        "2020-02-29.;-1.5.;2e3.;true",
        ".;.;.;",
        "a;b;c;d",
        *bad_value_lines,
    ]
    numbered_lines = frame(
        [("f", line_no, line) for line_no, line in enumerate(lines, start=1)],
        LINE_SCHEMA,
    )
    target = workspace.table("typed")
    quarantine = workspace.table("quarantine")
    assert load_dump(numbered_lines, dump_format, target, quarantine) == (2, 7)
    assert to_multiset(spark.table(target)) == to_multiset(
        [
            ("f", 2, date(2020, 2, 29), Decimal("-1.50"), 2000.0, True),
            ("f", 3, None, None, None, None),
        ]
    )
    assert to_multiset(
        spark.table(quarantine).select("raw_line", "status")
    ) == to_multiset(
        [("a;b;c;d", "bad_shape"), *[(line, "bad_value") for line in bad_value_lines]]
    )
