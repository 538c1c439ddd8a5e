"""Test JDBC reads against embedded Derby; SQL for other dialects is only checked as text."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import DoubleType, StringType, StructField, TimestampNTZType

from lakelevel import JdbcSource, Sizing
from lakelevel.operators.ranges import assign_key_ranges
from lakelevel.operators.windows import TimeWindow, assign_day_slices, filter_window
from lakelevel.plans.boundaries import compute_composite_boundaries
from lakelevel.plans.days import pack_days_into_slices, collect_slice_windows
from lakelevel.plans.reads import boundaries_from_probe
from lakelevel.sources import jdbc
from lakelevel.sources.dialects import get_dialect
from tests.support import parse_timestamp, to_multiset, collect_rows

COLUMN_DEFINITIONS = 'n BIGINT, "Odd ""name""" VARCHAR(20), t TIMESTAMP, d DATE, x DOUBLE, amount DECIMAL(9,3)'
TEXT_COLUMN = 'Odd "name"'
ORACLE_DATE = "TO_DATE('{}', 'YYYY-MM-DD HH24:MI:SS')"
WORDS = ["O'Brien", "a\\b", "Zed", "apple", "é", "", "%_"]
START = parse_timestamp("2018-11-01")
ROWS = [
    (
        n,
        WORDS[n % 7],
        START + timedelta(hours=3 * n),
        date(2018, 11, 1 + n // 8),
        n / 7,
        Decimal(n) / 8,
    )
    for n in range(80)
] + [(None,) * 6] * 2


@pytest.fixture(scope="module")
def source(in_database):
    return in_database(COLUMN_DEFINITIONS, ROWS + ROWS[:3])


@pytest.fixture(scope="module")
def table(spark, source):
    return jdbc.scan_jdbc(spark, source)


def with_partition_id(df):
    return df.withColumn("task", spark_partition_id())


def test_full_scan_preserves_rows_and_schema(table):
    assert to_multiset(table) == to_multiset(ROWS + ROWS[:3])
    types = [data_type for _, data_type in table.dtypes]
    assert types == [
        "bigint",
        "string",
        "timestamp_ntz",
        "date",
        "double",
        "decimal(9,3)",
    ]


@pytest.mark.parametrize("name", ["t", "d"])
@pytest.mark.parametrize(
    ("start", "end", "splits"),
    [
        ("2018-11-02 03:00", "2018-11-07 06:00", 1),
        ("2018-11-02 03:00:00.000001", "2018-11-07", 7),
        ("2018-11-04", "2018-11-04", 8),
    ],
)
def test_time_window_predicate_is_pushed_down(
    spark, source, table, name, start, end, splits
):
    df = jdbc.scan_jdbc_window(spark, source, name, start, end, splits)
    assert "Filter" not in df._jdf.queryExecution().optimizedPlan().toString()
    assert df.rdd.getNumPartitions() == (splits if start != end else 1)
    assert (
        to_multiset(df)
        == to_multiset(filter_window(table, name, start, end))
        != to_multiset([])
    )


@pytest.mark.parametrize("name", ["t", "d"])
def test_reads_one_partition_per_day_slice(spark, source, table, name):
    slice_args = name, "2018-11-02", "2018-11-09", 3
    assert to_multiset(
        with_partition_id(jdbc.scan_jdbc_day_slices(spark, source, *slice_args))
    ) == to_multiset(assign_day_slices(table, *slice_args))


def test_empty_window_preserves_schema(spark, source, table):
    df = jdbc.scan_jdbc_day_slices(spark, source, "t", "2018-11-02", "2018-11-02", 3)
    assert df.dtypes == table.dtypes and df.isEmpty()


@pytest.mark.parametrize(
    ("name", "boundaries"),
    [
        ("n", [70, 5, 40, 5, 10, 60, 20, 30, 50, -3]),
        ("n", []),
        (TEXT_COLUMN, ["apple", "O'Brien", "a\\b", "é"]),
        ("t", [START + timedelta(days=3), "2018-11-02 00:00:00.5"]),
        ("d", [date(2018, 11, 4)]),
        ("x", [3 / 7, 1e-9]),
        ("amount", [Decimal("1.125"), Decimal("1E+1")]),
    ],
)
def test_reads_one_partition_per_key_range(spark, source, table, name, boundaries):
    df = jdbc.scan_jdbc_ranges(spark, source, name.upper(), boundaries)
    assert to_multiset(with_partition_id(df)) == to_multiset(
        assign_key_ranges(table, name, boundaries)
    )


@pytest.mark.parametrize("names", [["line", "n"], ["code", "line", "n"]])
def test_composite_ranges_split_hot_key(spark, in_database, names):
    rows = [("x", 7 if n % 3 else n, n) for n in range(120)] + [
        ("x", 7, None),
        ("x", None, 1),
        (None, 7, 1),
    ]
    skewed_source = in_database("code VARCHAR(5), line INT, n INT", rows)
    boundaries_df = compute_composite_boundaries(
        jdbc.scan_jdbc(spark, skewed_source), names, 6
    )
    boundaries = collect_rows(boundaries_df.drop("boundary_no", "rows_below"))
    df = with_partition_id(
        jdbc.scan_jdbc_composite_ranges(spark, skewed_source, names, boundaries[::-1])
    )
    assert to_multiset(df.drop("task")) == to_multiset(rows)
    assert max(to_multiset(df.select("task")).values()) <= 22


def test_reads_one_partition_per_packed_slice(spark, source, table):
    slices_df = pack_days_into_slices(table, "t", "2018-11-01", "2018-11-11", 3)
    df = with_partition_id(
        jdbc.scan_jdbc_windows(spark, source, "t", collect_slice_windows(slices_df))
    )
    assert to_multiset(df.groupBy("task").count()) == to_multiset(
        slices_df.select("slice_id", "n_rows")
    )


def test_string_ranges_stay_disjoint_under_case_insensitive_collation(spark):
    url = "jdbc:derby:memory:case_blind;create=true;territory=en_US;collation=TERRITORY_BASED:PRIMARY"
    statement = spark._jvm.java.sql.DriverManager.getConnection(url).createStatement()
    statement.execute("CREATE TABLE words (w VARCHAR(9))")
    statement.execute(
        "INSERT INTO words VALUES 'a', 'B', 'c', 'D', 'e', 'Y', 'z', NULL"
    )
    df = jdbc.scan_jdbc_ranges(
        spark, JdbcSource(url, "words"), "w", ["B", "Y", "c", "e"]
    )
    assert to_multiset(with_partition_id(df)) == to_multiset(
        zip([*"aBcDeYz", None], [0, 1, 1, 1, 1, 4, 4, 5])
    )


def test_max_connections_limits_partition_count(spark, source, table):
    df = jdbc.scan_jdbc_ranges(
        spark, replace(source, max_connections=2), "n", range(0, 80, 10)
    )
    assert df.rdd.getNumPartitions() == 2
    assert to_multiset(df) == to_multiset(table)


def test_key_probe_respects_row_limit(spark, source):
    probe_df = jdbc.scan_jdbc_key_probe(spark, source, "n", limit=10)
    assert probe_df.columns == ["N"] and len(collect_rows(probe_df)) == 10


@pytest.mark.parametrize("name", ["n", TEXT_COLUMN, "t", "d", "x", "amount"])
def test_probe_at_row_limit_falls_back_to_full_column(spark, source, name):
    sizing = Sizing(small_table=5, rows_per_split=25)
    expected = boundaries_from_probe(spark, source, name, 50, sizing)
    assert len(expected) == 3
    assert (
        boundaries_from_probe(spark, source, name, 50, replace(sizing, probe_rows=10))
        == expected
    )


def test_repr_omits_credentials():
    # Both passwords are dummy test values.
    source = JdbcSource(
        "jdbc:mysql://db/x?password=in-url", "t", "reader", "not-a-real-password"
    )
    assert "password" not in repr(source)
    assert source.properties["fetchsize"] == "1000"


def test_dialect_depends_only_on_url_scheme():
    assert get_dialect("jdbc:postgresql://oracle-host/mysql") is get_dialect(
        "JDBC:PostgreSQL:x"
    )
    with pytest.raises(ValueError, match="must start with"):
        JdbcSource("jdbc:unknown://oracle", "t")


@pytest.mark.parametrize(
    ("vendor", "name", "text", "time", "limited"),
    [
        (
            "oracle",
            '"a""]`"',
            r"'O''B\'",
            ORACLE_DATE,
            "SELECT c FROM t WHERE ROWNUM <= 9",
        ),
        ("mysql", '`a"]```', r"'O''B\\'", "TIMESTAMP '{}'", "SELECT c FROM t LIMIT 9"),
        (
            "sqlserver",
            '[a"]]`]',
            r"N'O''B\'",
            "CAST('{}' AS DATETIME2)",
            "SELECT TOP 9 c FROM t",
        ),
        (
            "postgresql",
            '"a""]`"',
            r"E'O''B\\'",
            "TIMESTAMP '{}'",
            "SELECT c FROM t LIMIT 9",
        ),
        (
            "db2",
            '"a""]`"',
            r"'O''B\'",
            "TIMESTAMP('{}')",
            "SELECT c FROM t FETCH FIRST 9 ROWS ONLY",
        ),
    ],
)
def test_generates_vendor_specific_sql(vendor, name, text, time, limited):
    dialect = get_dialect(f"jdbc:{vendor}://host")
    assert dialect.name('a"]`') == name
    assert dialect.literal("O'B\\") == text
    assert dialect.first_rows("c", "t", 9) == limited
    window = TimeWindow.between("2018-10-01", "2018-10-02 06:30", closed=False)
    lower_bound = time.format("2018-10-01 00:00:00")
    upper_bound = time.format("2018-10-02 06:30:00")
    quoted_column = dialect.name("t")
    condition = jdbc.window_condition(
        dialect, StructField("t", TimestampNTZType()), window
    )
    assert (
        condition
        == f"{quoted_column} >= {lower_bound} AND {quoted_column} < {upper_bound}"
    )


def test_timestamp_literal_preserves_fractional_seconds():
    assert get_dialect("jdbc:oracle:x").literal(
        parse_timestamp("2018-10-01 06:30:00.25")
    ) == ("TIMESTAMP '2018-10-01 06:30:00.250000'")


def test_range_conditions_skip_non_comparable_boundaries():
    oracle = get_dialect("jdbc:oracle:thin:@host")
    string_conditions = jdbc.range_conditions(
        oracle, StructField("c", StringType()), ["", "a\0", "m"]
    )
    assert string_conditions == ["\"c\" < 'm'", "\"c\" >= 'm'", '"c" IS NULL']
    numeric_conditions = jdbc.range_conditions(
        oracle, StructField("c", DoubleType()), [math.nan, math.inf]
    )
    assert numeric_conditions == ["1 = 1"]
