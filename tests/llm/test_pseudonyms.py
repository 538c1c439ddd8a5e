"""Test that pseudonymisation is format-preserving, consistent and reversible. All PII here is synthetic."""

from __future__ import annotations

import re
from datetime import date, datetime
from ipaddress import IPv6Address

import pytest
from pyspark.sql.functions import lit

from lakelevel.llm import pseudonyms, queries
from lakelevel.llm.feistel import FeistelPermutation
from lakelevel.llm.pseudonyms import Pseudonymiser
from tests.llm.conftest import DOC_SCHEMA, EDGE_CASE_ROWS
from tests.support import to_multiset, collect_rows

KEY = b"made up for the tests"
FORWARD = Pseudonymiser(KEY)
BACK = Pseudonymiser(KEY, -1)

VALUES = [
    ("email", "Jo.Doe+tag7@mail4.example.com"),
    ("email", "zoë@example.org"),
    ("email", "x" * 600 + "@" + "sub." * 100 + "example.org"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "DE89370400440532013000"),
    ("card", "4111 1111 1111 1111"),
    ("card", "378282246310005"),
    ("card", "0759539412582376"),
    ("ssn", "078-05-1120"),
    ("ip", "192.0.2.17"),
    ("ip", "192.168.001.010"),
    ("date", "1984-02-29"),
    ("date", "17/03/1990"),
    ("date", "04-16-1992"),
    ("date", "31.12.2020"),
    ("date", "12/31/2020"),
    ("phone", "+1 (017) 555-0113"),
    ("phone", "212-555-0199"),
    ("phone", "+44 20 7946 0958"),
]


def get_format_pattern(text):
    return re.sub(r"[^\W\d]", "a", re.sub(r"\d", "0", text)), [
        character.isupper() for character in text
    ]


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_permutation_is_single_cycle_and_invertible(size):
    permutation = FeistelPermutation(KEY, "tweak", size)
    visited = [0]
    for _ in range(size):
        visited.append(permutation.step(visited[-1]))
        assert permutation.step(visited[-1], -1) == visited[-2]
    assert sorted(visited[1:]) == list(range(size))


@pytest.mark.parametrize("kind, value", VALUES, ids=lambda text: text[:24])
def test_pseudonym_preserves_format_and_round_trips(kind, value):
    text = f"😀 see ({value}), or {value}."
    rewritten, spans = FORWARD.rewrite(text)
    first, second = (rewritten[span["start"] : span["end"]] for span in spans)
    assert {span["kind"] for span in spans} == {kind} and rewritten == text.replace(
        value, first
    )
    assert first == second != value and get_format_pattern(first) == get_format_pattern(
        value
    )
    assert (
        BACK.rewrite(rewritten) == (text, spans)
        and Pseudonymiser(b"another").rewrite(text)[0] != rewritten
    )


@pytest.mark.parametrize("n_digits", [36, 324, 120_000])
def test_credential_pseudonym_is_hex_and_bare_digest_is_unchanged(n_digits):
    digits = "0f3a9c1be27d" * (n_digits // 12)
    text = f'API_KEY = "{digits}", commit {digits}'
    rewritten, spans = FORWARD.rewrite(text)
    pseudonym, commit_hash = re.fullmatch(
        'API_KEY = "([0-9a-f]+)", commit (.*)', rewritten
    ).groups()
    assert (
        len(pseudonym) == n_digits
        and digits[:12] not in pseudonym
        and commit_hash == digits
    )
    assert [span["kind"] for span in spans] == ["credential"] and BACK.rewrite(
        rewritten
    )[0] == text


def test_check_digits_stay_valid():
    card = FORWARD.rewrite("4111111111111111")[0]
    assert (
        card[0] == "4"
        and sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(card)) % 10
        == 0
    )
    iban = FORWARD.rewrite("DE89370400440532013000")[0]
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def test_date_pseudonym_is_consistent_across_formats():
    date_formats = [
        "%Y-%m-%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%B %d, %Y",
        "%d %B %Y",
        "%Y-%m-%dT08:30:00",
    ]
    date_formats += ["%d/%m/%Y", "%b %d, %Y"]
    dates = {
        datetime.strptime(
            FORWARD.rewrite(date(1999, 7, 14).strftime(fmt))[0], fmt
        ).date()
        for fmt in date_formats
    }
    assert len(dates) == 1 and date(1999, 7, 14) not in dates


def test_dates_follow_keyed_cycle_within_ambiguity_class_without_collisions():
    first_ordinal = pseudonyms.FIRST_DAY.toordinal()
    size = (pseudonyms.LAST_DAY - pseudonyms.FIRST_DAY).days + 1
    permutation = FeistelPermutation(KEY, "date", size)
    cycle = [0]
    expected = {}
    while len(cycle) < size:
        cycle.append(permutation.step(cycle[-1]))
    dates = [date.fromordinal(first_ordinal + offset) for offset in cycle]
    for fmt, is_unambiguous in (
        ("%m/%d/%Y", False),
        ("%m/%d/%Y", True),
        ("%d/%m/%Y", True),
    ):
        formatted = [
            day.strftime(fmt) for day in dates if (day.day > 12) == is_unambiguous
        ]
        expected |= dict(zip(formatted, formatted[1:] + formatted[:1]))
    assert FORWARD.rewrite(" ".join(expected))[0].split() == list(expected.values())
    assert len(set(dates)) == size and sorted(expected.values()) == sorted(expected)


def test_equivalent_values_get_equivalent_pseudonyms():
    def pseudonymise_all(*variants):
        results = [FORWARD.rewrite(text)[0] for text in variants]
        assert not set(results) & set(variants)
        return results

    (phone,) = {
        re.sub(r"\D", "", text)
        for text in pseudonymise_all(
            "+442079460958", "+44 20 7946 0958", "+44-2079-460958"
        )
    }
    assert phone.startswith("44")
    assert (
        len(
            {
                tuple(map(int, text.split(".")))
                for text in pseudonymise_all("192.168.001.010", "192.168.1.10")
            }
        )
        == 1
    )
    ipv6_pseudonyms = pseudonymise_all(
        "2001:0DB8:0000:0000:0000:8A2E:0370:7334", "2001:db8::8a2e:370:7334"
    )
    assert len(set(map(IPv6Address, ipv6_pseudonyms))) == 1
    assert BACK.rewrite(ipv6_pseudonyms[1])[0] == "2001:db8::8a2e:370:7334"
    lower, title, ordinal = pseudonymise_all(
        "5 march 1990", "5 March 1990", "5th of March 1990"
    )
    assert lower == title.lower() and re.sub("(st|nd|rd|th) of", "", ordinal) == title


def test_adjacent_values_are_detected_separately():
    text = "+1 (826) 555-0181 190.137.223.204 7536784127813050 4845168114407329 a.b@example.com###"
    assert [span["kind"] for span in FORWARD.rewrite(text)[1]] == [
        "phone",
        "ip",
        "card",
        "card",
        "email",
    ]


@pytest.mark.parametrize(
    "text",
    [
        "2021-02-30 and 1789-07-14",
        "999.1.1.1 v1.2.3.4.5",
        "666-12-3456",
        "at 2020:10:30 in feed::add",
        "1700000000001 ms",
        "3.1415926535897932",
        "DE00370400440532013000",
    ]
    + [
        "ab4111111111111111cd",
        "Version 2.0, 12 May @ 5",
        "1" * 50_000,
        "a" * 50_000 + "@",
        "+1 " * 20_000,
    ],
    ids=lambda text: text[:24],
)
def test_invalid_values_are_unchanged(text):
    assert FORWARD.rewrite(text) == (text, [])


def test_edge_case_rows_and_empty_input(odd_docs, no_docs):
    result_df = pseudonyms.pseudonymise(odd_docs.withColumn("__new_text", lit(1)), KEY)
    assert result_df.columns == [name for name in odd_docs.columns if name != "pii"] + [
        "__new_text",
        "pii",
    ]
    assert to_multiset(result_df.select("doc_id", "text", "pii")) == to_multiset(
        (*row, []) for row in EDGE_CASE_ROWS
    )
    assert pseudonyms.pseudonymise(
        no_docs, KEY
    ).count() == 0 and KEY.decode() not in repr(FORWARD)


def test_pseudonyms_are_consistent_across_partitions_and_reversible(frame):
    rows = [
        (doc_id, f"{doc_id}: " + "; ".join(value for _, value in VALUES))
        for doc_id in range(4)
    ]
    pseudonymised_df = pseudonyms.pseudonymise(
        frame(rows, DOC_SCHEMA).repartition(4), KEY
    )
    assert (
        len({row.text[3:] for row in pseudonymised_df.collect()} - {rows[0][1][3:]})
        == 1
    )
    assert to_multiset(
        pseudonyms.reidentify(pseudonymised_df, KEY).drop("pii")
    ) == to_multiset(rows)


def test_query_replaces_all_pii_and_preserves_clean_documents(spark, corpus_dir):
    patterns = [
        r"\S+@\S+\.com",
        r"\b\d{16}\b",
        r"\d+\.\d+\.\d+\.\d+",
        r"\(\d{3}\) \d{3}-\d{4}",
        r'token = "\w+"',
    ]
    pii_regex = re.compile("|".join(patterns), re.IGNORECASE)
    original_texts = dict(
        collect_rows(
            queries.read_table(spark, corpus_dir, "documents").select("doc_id", "text")
        )
    )
    for row in queries.pseudonymised_documents(spark, corpus_dir).collect():
        text = original_texts.pop(row.doc_id)
        pii_values = pii_regex.findall(text)
        assert pii_values or row.text == text
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
    assert not original_texts
