"""Test source-to-lake anti joins on keys, null-safe keys and full rows."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import collate

from lakelevel import anti_join_full_row, anti_join_keys, anti_join_keys_null_safe
from lakelevel.operators.compare import align_columns, count_copies, distinct_new_rows
from tests.support import to_multiset, few_examples

KEY_VALUE_SCHEMA = "k int, v string"

# Source rows, lake rows, and expected row counts for the key, null-safe key and full-row anti joins.
CASES = {
    "unchanged": ([(1, "a")], [(1, "a")], (0, 0, 0)),
    "updated": ([(2, "new")], [(2, "old")], (0, 0, 1)),
    "new and twice in the source": ([(3, "c"), (3, "c")], [(0, "z")], (2, 2, 2)),
    "twice in the source, once in the lake": (
        [(4, "d"), (4, "d")],
        [(4, "d")],
        (0, 0, 0),
    ),
    "null key on both sides": ([(None, "e")], [(None, "e")], (1, 0, 0)),
    "null value on both sides": ([(5, None)], [(5, None)], (0, 0, 0)),
    "null against empty text": ([(6, None)], [(6, "")], (0, 0, 1)),
    "trailing space": ([(7, "g ")], [(7, "g")], (0, 0, 1)),
    "deleted at the source": ([(8, "h")], [(8, "h"), (9, "i")], (0, 0, 0)),
}

small_tables = st.lists(
    st.tuples(st.sampled_from([None, 0, 1, 2]), st.sampled_from([None, "", "a"]))
)


@pytest.mark.parametrize("case", CASES)
def test_match_rules(frame, case):
    source, lake = (frame(rows, KEY_VALUE_SCHEMA) for rows in CASES[case][:2])
    by_key = anti_join_keys(source, lake, "k")
    null_safe = anti_join_keys_null_safe(source, lake, "K")
    counts = by_key.count(), null_safe.count(), anti_join_full_row(source, lake).count()
    assert counts == CASES[case][2]


@few_examples
@given(small_tables, small_tables)
def test_anti_joins_match_brute_force(frame, source_rows, lake_rows):
    source = frame(source_rows, KEY_VALUE_SCHEMA)
    lake = frame(lake_rows, KEY_VALUE_SCHEMA)
    lake_keys = {k for k, _ in lake_rows}
    assert to_multiset(anti_join_keys(source, lake, "k")) == to_multiset(
        row for row in source_rows if row[0] is None or row[0] not in lake_keys
    )
    assert to_multiset(anti_join_keys_null_safe(source, lake, "k")) == to_multiset(
        row for row in source_rows if row[0] not in lake_keys
    )
    assert to_multiset(anti_join_full_row(source, lake)) == to_multiset(
        r for r in source_rows if r not in lake_rows
    )


@few_examples
@given(small_tables, small_tables)
def test_anti_join_is_empty_after_appending_delta(frame, source_rows, lake_rows):
    source = frame(source_rows, KEY_VALUE_SCHEMA)
    lake = frame(lake_rows, KEY_VALUE_SCHEMA)
    assert anti_join_full_row(
        source, lake.union(anti_join_full_row(source, lake))
    ).isEmpty()


def test_preserves_source_column_order_and_types(frame):
    source = frame([("x", 1, Decimal("1.50"))], "v string, k smallint, d decimal(4,2)")
    wider_lake = frame(
        [("y", 2, Decimal("1.505"), 0)],
        "name string, K bigint, e decimal(9,3), extra int",
    )
    for delta in (
        anti_join_keys(source, wider_lake, "k"),
        anti_join_full_row(source, wider_lake),
    ):
        assert delta.dtypes == source.dtypes
        assert to_multiset(delta) == to_multiset(source)


def test_full_row_join_matches_by_position_and_ignores_trailing_lake_columns(frame):
    source = frame([(1, "a"), (2, "b")], "addr int, addr1 string")
    lake = frame(
        [(1, "a", "ignored"), (2, "B", "ignored")],
        "id bigint, `a.name` string, loaded string",
    )
    assert to_multiset(anti_join_full_row(source, lake)) == to_multiset([(2, "b")])


def test_dots_and_backticks_in_column_names_are_treated_literally(frame):
    source, lake = (
        frame(rows, KEY_VALUE_SCHEMA).toDF("a.b", "c`d")
        for rows in ([(1, "x"), (2, "y")], [(1, "x")])
    )
    assert to_multiset(anti_join_keys(source, lake, ["a.b", "c`d"])) == to_multiset(
        [(2, "y")]
    )
    assert to_multiset(anti_join_full_row(source, lake)) == to_multiset([(2, "y")])


def test_floats_compare_by_value_and_are_returned_unchanged(frame):
    rows = [(1, math.nan), (2, -0.0), (3, -0.0), (3, 0.0), (4, 0.5)]
    lake = frame([(1, math.nan), (2, 0.0), (4, 0.5 + 1e-12)], "k int, x double")
    assert to_multiset(
        anti_join_full_row(frame(rows, "k int, x float"), lake)
    ) == to_multiset(rows[2:])


def test_nested_values_compare_exactly_ignoring_map_order(frame):
    schema = "l array<double>, s struct<a:int,m:map<string,int>>, b binary"
    unchanged = ([0.0, None], (1, [("x", 1), ("y", 2)]), b"\0")
    changed = [(None, None, b""), ([1.0, 2.0], None, None), ([], None, None)]
    lake = [
        ([-0.0, None], (1, [("y", 2), ("x", 1)]), b"\0"),
        ([], None, b""),
        ([2.0, 1.0], None, None),
        ([], (None, None), None),
    ]
    delta = anti_join_full_row(
        frame([unchanged, *changed], schema), frame(lake, schema)
    )
    assert to_multiset(delta) == to_multiset(changed)


def test_strings_compare_exactly_regardless_of_collation(frame):
    def make_case_insensitive_df(rows):
        return frame(rows, "v string").select(collate("v", "UTF8_LCASE").alias("v"))

    source = make_case_insensitive_df([("a",), ("A",), ("b",), ("B",)])
    lake = make_case_insensitive_df([("a",), ("b",), ("B",)])
    for delta in (anti_join_full_row(source, lake), anti_join_keys(source, lake, "v")):
        assert [row.v for row in delta.collect()] == ["A"]


def test_rejects_source_with_more_columns_than_lake(frame):
    with pytest.raises(ValueError, match="2 columns"):
        anti_join_full_row(frame([], KEY_VALUE_SCHEMA), frame([], "k int"))


def test_type_mismatch_error_lists_all_incompatible_columns(frame):
    source = frame([], "a bigint, b int, c string")
    lake = frame([], "x double, y long, z int")
    with pytest.raises(
        ValueError, match=r"a \(bigint\) with x \(double\); c \(string\) with z \(int\)"
    ):
        anti_join_full_row(source, lake)


def test_align_columns_warns_on_reordered_names(frame):
    with pytest.warns(UserWarning, match="another order"):
        aligned = align_columns(frame([(1, 2, 3)], "b int, a int, c int"), ["a", "b"])
    assert aligned.first().asDict() == {"a": 1, "b": 2}


def test_counts_row_occurrences_per_table(frame):
    counts = count_copies(
        ours=frame([(1, None)] * 2, KEY_VALUE_SCHEMA),
        theirs=frame([(1, None), (2, "")], KEY_VALUE_SCHEMA),
    )
    assert to_multiset(counts) == to_multiset([(1, None, 2, 1), (2, "", 0, 1)])


def test_new_batch_rows_are_deduplicated(frame):
    batch = frame([(1, "a"), (None, None), (None, None), (2, None)], KEY_VALUE_SCHEMA)
    table = frame([(1, "a"), (None, "")], KEY_VALUE_SCHEMA)
    assert to_multiset(distinct_new_rows(batch, table)) == to_multiset(
        [(None, None), (2, None)]
    )
