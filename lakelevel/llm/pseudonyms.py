"""Format-preserving pseudonymisation of personally identifiable information (PII).

Each value that passes validation for its PII type is mapped through a keyed permutation of all
values with that format. Equal values get the same pseudonym across documents and runs, distinct
values never collide, and no mapping table is stored or shuffled. The key reverses the mapping.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache, lru_cache
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from lakelevel.functions.names import resolve_column_name
from lakelevel.llm.batches import as_bytes, get_column, text_as_utf8, with_batch_columns
from lakelevel.llm.feistel import FeistelPermutation
from lakelevel.scratch import unique_name

MONTHS = "January February March April May June July August September October November December".split()
FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)

# Longer values are permuted in chained blocks of this many symbols to keep the runtime linear.
_BLOCK_SYMBOLS = 256

# One- and two-digit country calling codes are listed explicitly; all others have three digits.
_CALLING_CODE = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3}"

# Lookarounds that prevent a match inside a word, a decimal fraction or a longer dotted number.
_BEFORE = r"(?<![0-9A-Za-z])(?<![0-9]\.)"
_AFTER = r"(?![0-9A-Za-z]|\.[0-9])"
_YEAR = "(?P<year>(?:19|20)[0-9]{2})"
_MONTH = "(?P<month>[0-9]{1,2})"
_DAY = "(?P<day>[0-9]{1,2})"
_SHORT_MONTHS = [name[:3] for name in MONTHS]
_MONTH_NAME = f"(?=[A-Za-z]{{3,9}}+\\.?,? \\d)(?P<name>(?i:{'|'.join([*MONTHS, 'Sept', *_SHORT_MONTHS])}))\\.?"
_ORDINAL_DAY = f"{_DAY}(?P<ending>st|nd|rd|th)?"
_PII_PREFILTER = re.compile(rb"[0-9@]|::")


@dataclass(frozen=True)
class Pseudonymiser:
    """Replaces PII using permutations derived from a secret ``key``; ``direction=-1`` inverts them."""

    key: bytes
    direction: int = 1

    def __repr__(self) -> str:
        return f"Pseudonymiser(direction={self.direction})"

    def rewrite(self, text: str) -> tuple[str, list[dict]]:
        """Return the rewritten text and the ``kind``, ``start`` and ``end`` of each pseudonym in it."""
        replacements, masked_text = [], text
        for kind, pattern, replace in _PII_RULES:

            def record_and_mask(match: re.Match) -> str:
                if (pseudonym := replace(self, match)) is None:
                    return match[0]
                replacements.append((*match.span(), kind, pseudonym))
                return "\0" * len(match[0])

            masked_text = pattern.sub(record_and_mask, masked_text)
        parts, spans, cursor, shift = [], [], 0, 0
        for start, end, kind, pseudonym in sorted(replacements):
            parts += [text[cursor:start], pseudonym]
            spans.append(
                {
                    "kind": kind,
                    "start": start + shift,
                    "end": start + shift + len(pseudonym),
                }
            )
            cursor = end
            shift = shift + len(pseudonym) - (end - start)
        return "".join([*parts, text[cursor:]]), spans

    def _move(
        self, tweak: str, values: Sequence, alphabets: Sequence[Sequence]
    ) -> list:
        """Permute a tuple of values, one from each alphabet."""
        permuted = []
        for start in range(0, len(values), _BLOCK_SYMBOLS):
            block = slice(start, start + _BLOCK_SYMBOLS)
            permuted += self._move_block(tweak, values[block], alphabets[block])
            ciphertext = (permuted if self.direction == 1 else values)[block]
            tweak = hashlib.sha256(
                "".join(map(str, [tweak, *ciphertext])).encode()
            ).hexdigest()
        return permuted

    def _move_block(
        self, tweak: str, values: Sequence, alphabets: Sequence[Sequence]
    ) -> list:
        """Permute one block, treating its values as the digits of a single mixed-radix number."""
        number = 0
        for value, alphabet in zip(values, alphabets):
            number = number * len(alphabet) + alphabet.index(value)
        number = _cached_permutation(self.key, tweak, prod(map(len, alphabets))).step(
            number, self.direction
        )
        permuted = []
        for alphabet in reversed(alphabets):
            number, index = divmod(number, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]

    def _scramble(self, tweak: str, text: str) -> str:
        """Permute the letters and digits jointly, preserving character classes and separators."""
        characters = [character for character in text if character.isalnum()]
        permuted = iter(
            self._move(
                tweak, characters, [_alphabet(character) for character in characters]
            )
        )
        return "".join(
            next(permuted) if character.isalnum() else character for character in text
        )

    def _email(self, match: re.Match) -> str:
        mailbox = self._scramble("mailbox", match["box"])
        host = self._scramble("domain", match["host"])
        return f"{mailbox}@{host}{match['top']}"

    def _credential(self, match: re.Match) -> str:
        """Pseudonymise a hexadecimal key in an assignment; like a card number, it identifies an account."""
        digits = match["digits"]
        alphabet = "0123456789" + ("ABCDEF" if digits.isupper() else "abcdef")
        return match["label"] + "".join(
            self._move("credential", digits, [alphabet] * len(digits))
        )

    def _iban(self, match: re.Match) -> str | None:
        country, account = match[0][:2], match[0][4:]
        if _iban_check_digits(country, account) != match[0][2:4]:
            return None
        account = self._scramble(f"iban {country}", account)
        return country + _iban_check_digits(country, account) + account

    def _card(self, match: re.Match) -> str | None:
        """Pseudonymise a card number, preserving the network digit and Luhn remainder so valid numbers stay valid.

        16-digit numbers that fail the Luhn check are also replaced: a mistyped card number is just as sensitive.
        """
        number = match[0]
        remainder = _luhn_remainder(match[0])
        if remainder and sum(map(str.isdigit, number)) != 16:
            return None
        payload = number[0] + self._scramble(
            f"card {number[0]} {remainder}", number[1:-1]
        )
        return payload + str((remainder - _luhn_remainder(payload + "0")) % 10)

    def _social_security(self, match: re.Match) -> str | None:
        alphabets = [_social_security_areas(), range(1, 100), range(1, 10_000)]
        fields = [int(field) for field in match[0].split("-")]
        if not all(field in alphabet for field, alphabet in zip(fields, alphabets)):
            return None
        return "{:03}-{:02}-{:04}".format(*self._move("ssn", fields, alphabets))

    def _ip_address(self, match: re.Match) -> str | None:
        octets = match[0].split(".")
        return (
            ".".join(self._move_fields("ip", octets, 10, 256))
            if max(map(int, octets)) < 256
            else None
        )

    def _ip6_address(self, match: re.Match) -> str | None:
        """Pseudonymise an IPv6 address, keeping the first group (network type) and zero groups (may be omitted)."""
        try:
            ipaddress.IPv6Address(match[0])
        except ValueError:
            return None
        groups = match[0].split(":")
        indices = [
            index for index, group in enumerate(groups) if index and group.strip("0")
        ]
        for index, permuted in zip(
            indices,
            self._move_fields("ip6", [groups[i] for i in indices], 16, 1 << 16, 1),
        ):
            groups[index] = permuted.upper() if match[0].isupper() else permuted
        return ":".join(groups) if indices else None

    def _move_fields(
        self, tweak: str, fields: list[str], base: int, stop: int, min_value: int = 0
    ) -> list[str]:
        """Permute numeric fields, preserving each field's significant digit count and leading zeros."""
        widths = [len(field.lstrip("0")) or 1 for field in fields]
        alphabets = [
            range(
                base ** (width - 1) if width > 1 else min_value, min(base**width, stop)
            )
            for width in widths
        ]
        permuted = self._move(tweak, [int(field, base) for field in fields], alphabets)
        return [
            format(number, "x" if base == 16 else "d").zfill(len(field))
            for number, field in zip(permuted, fields)
        ]

    def _phone(self, match: re.Match) -> str | None:
        if not 7 <= sum(map(str.isdigit, match["number"])) <= 14:
            return None
        return match["country"] + self._scramble("phone", match["number"])

    def _date(self, match: re.Match) -> str | None:
        """Permute the parsed date rather than its text, so it maps consistently across formats."""
        fields = {name: value for name, value in match.groupdict().items() if value}
        month_name = fields.get("name", "")
        month = (
            _SHORT_MONTHS.index(month_name[:3].title()) + 1
            if month_name
            else int(fields["month"])
        )
        try:
            day = self._move_day(date(int(fields["year"]), month, int(fields["day"])))
        except ValueError:
            return None
        width = 1 if month_name else min(len(fields["day"]), len(fields["month"]))
        name = (MONTHS if month_name.title() in MONTHS else _SHORT_MONTHS)[
            day.month - 1
        ]
        replacements = {
            "year": day.year,
            "name": (
                name.lower()
                if month_name.islower()
                else name.upper() if month_name.isupper() else name
            ),
            "month": f"{day.month:0{width}}",
            "day": f"{day.day:0{width}}",
            "ending": (
                "th"
                if day.day in (11, 12, 13)
                else {1: "st", 2: "nd", 3: "rd"}.get(day.day % 10, "th")
            ),
        }
        text = match[0]
        for name in sorted(fields, key=match.start, reverse=True):
            start, end = (offset - match.start() for offset in match.span(name))
            text = f"{text[:start]}{replacements[name]}{text[end:]}"
        return text

    def _move_day(self, original: date) -> date:
        """Permute a date, cycle-walking to preserve whether its day could be parsed as a month (day <= 12).

        The pseudonym then parses in the same field order as the original, so formatted dates never collide.
        """
        ordinals = range(FIRST_DAY.toordinal(), LAST_DAY.toordinal() + 1)
        permuted = original
        while True:
            permuted = date.fromordinal(
                *self._move("date", [permuted.toordinal()], [ordinals])
            )
            if (permuted.day > 12) == (original.day > 12):
                return permuted


def _compile_number_pattern(pattern: str) -> re.Pattern:
    return re.compile(f"{_BEFORE}(?:{pattern}){_AFTER}", re.ASCII)


# Rules are in priority order: text replaced by one rule is masked from later rules.
_PII_RULES: list[
    tuple[str, re.Pattern, Callable[[Pseudonymiser, re.Match], str | None]]
] = [
    (
        "credential",
        re.compile(
            r"""(?P<label>(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?)"""
            r"(?P<digits>[0-9a-f]{24,}+|[0-9A-F]{24,}+)(?![0-9A-Za-z])"
        ),
        Pseudonymiser._credential,
    ),
    (
        "email",
        re.compile(
            r"(?<![\w.%+-])(?P<box>[\w.%+-]++)@(?P<host>\w[\w.-]*)(?P<top>\.[^\W\d_]{2,})"
        ),
        Pseudonymiser._email,
    ),
    (
        "iban",
        _compile_number_pattern(
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"
        ),
        Pseudonymiser._iban,
    ),
    (
        "card",
        _compile_number_pattern(
            r"(?<!\+)(?:\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5}))"
        ),
        Pseudonymiser._card,
    ),
    (
        "ssn",
        _compile_number_pattern(r"\d{3}-\d\d-\d{4}"),
        Pseudonymiser._social_security,
    ),
    (
        "ip",
        _compile_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"),
        Pseudonymiser._ip_address,
    ),
    (
        "ip",
        _compile_number_pattern(
            r"(?i:(?:[23][\da-f]{3}|f[cd][\da-f]{2}|fe80)(?:::?[\da-f]{1,4}){1,7}(?:::)?)"
        ),
        Pseudonymiser._ip6_address,
    ),
    (
        "date",
        _compile_number_pattern(f"{_YEAR}[-/]{_MONTH}[-/]{_DAY}(?:T\\d\\d(?=:))?"),
        Pseudonymiser._date,
    ),
    ("date", _compile_number_pattern(f"{_MONTH}/{_DAY}/{_YEAR}"), Pseudonymiser._date),
    (
        "date",
        _compile_number_pattern(f"{_DAY}[./-]{_MONTH}[./-]{_YEAR}"),
        Pseudonymiser._date,
    ),
    (
        "date",
        _compile_number_pattern(f"{_MONTH}[.-]{_DAY}[.-]{_YEAR}"),
        Pseudonymiser._date,
    ),
    (
        "date",
        _compile_number_pattern(f"{_MONTH_NAME} {_ORDINAL_DAY},? {_YEAR}"),
        Pseudonymiser._date,
    ),
    (
        "date",
        _compile_number_pattern(f"{_ORDINAL_DAY} (?:of )?{_MONTH_NAME},? {_YEAR}"),
        Pseudonymiser._date,
    ),
    (
        "phone",
        _compile_number_pattern(
            r"(?P<country>(?:\+?1[ .-]?)?)(?P<number>(?:\(\d{3}\)[ -]?|\d{3}[.-])\d{3}[ .-]\d{4})"
        ),
        Pseudonymiser._phone,
    ),
    (
        "phone",
        _compile_number_pattern(
            rf"(?P<country>\+(?>{_CALLING_CODE})[ .-]?)(?P<number>(?:\(\d{{1,4}}\) ?)?\d(?:[ .-]?\d){{5,12}})"
        ),
        Pseudonymiser._phone,
    ),
]


def pseudonymise(docs: DataFrame, key: bytes, text_column: str = "text") -> DataFrame:
    """Replace PII in the text column and add a ``pii`` column with the kind, start and end of each pseudonym.

    Supported kinds are ``credential`` (a labelled hexadecimal key), ``email``, ``iban``, ``card``, ``ssn``,
    ``ip`` (IPv4 and IPv6), ``date`` (1900 to 2099; ambiguous dates are month-first with slashes and day-first
    otherwise) and ``phone``. Values may have any length. Offsets are in code points of the rewritten text.

    All other content is unchanged and nulls are preserved. In texts that contain a pseudonym, malformed
    UTF-8 becomes U+FFFD. Anyone with ``key`` can :func:`reidentify` the data, so keep it secret.
    """
    return _apply_pseudonymiser(docs, Pseudonymiser(key), text_column)


def reidentify(docs: DataFrame, key: bytes, text_column: str = "text") -> DataFrame:
    """Reverse :func:`pseudonymise`. Restored dates may be zero-padded or use the full month name."""
    return _apply_pseudonymiser(docs, Pseudonymiser(key, direction=-1), text_column)


def _apply_pseudonymiser(
    docs: DataFrame, pseudonymiser: Pseudonymiser, text_column: str
) -> DataFrame:
    if not pseudonymiser.key:
        raise ValueError("pseudonyms need a key")

    tmp_col = unique_name("text")

    def rewrite_batch(texts: pa.Array) -> dict:
        results = [
            (
                pseudonymiser.rewrite(text.decode(errors="replace"))
                if _PII_PREFILTER.search(text)
                else (None, [])
            )
            for text in as_bytes(texts)
        ]
        return {
            tmp_col: [text if spans else None for text, spans in results],
            "pii": [spans for _, spans in results],
        }

    schema = f"{tmp_col} string, pii array<struct<kind string, start long, end long>>"
    rewritten = with_batch_columns(
        docs, text_as_utf8(docs, text_column), rewrite_batch, schema
    )
    text = coalesce(tmp_col, get_column(docs, text_column))
    return rewritten.withColumn(resolve_column_name(docs, text_column), text).drop(
        tmp_col
    )


_cached_permutation = lru_cache(maxsize=4096)(FeistelPermutation)


@cache
def _alphabet(character: str) -> str:
    """Return the characters in the same Unicode category and 128-code-point block (a-z, A-Z or 0-9 in ASCII)."""
    block_start = ord(character) & ~127
    category = unicodedata.category(character)
    return "".join(
        other
        for other in map(chr, range(block_start, block_start + 128))
        if unicodedata.category(other) == category
    )


@cache
def _social_security_areas() -> list[int]:
    return [area for area in range(1, 900) if area != 666]


def _luhn_remainder(number: str) -> int:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def _iban_check_digits(country: str, account: str) -> str:
    digits = "".join(
        str(int(character, 36))
        for character in f"{account}{country}00"
        if character != " "
    )
    return f"{98 - int(digits) % 97:02}"
