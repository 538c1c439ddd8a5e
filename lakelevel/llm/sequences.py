"""Counting the frequent token sequences of a corpus, one length after the other, and looking them up.

A sequence is known by a 64-bit key, a hash of the keys of its two parts that are one token shorter: its
context and its suffix. It can be frequent only if both of those are. Tasks merge such candidates and
shuffle them packed, as one row per batch and range of keys, at a small part of a row's cost for each.
Keys that are to be looked up in a table travel the same way, and so do the values found for them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, shiftright, shiftrightunsigned

from lakelevel.functions.numbers import total
from lakelevel.llm.batches import (
    as_bytes,
    split_batches,
    map_batches,
    pack_binary,
    unpack_binary,
)
from lakelevel.llm.words import WordBatch, hash_values, mix64

# Ends every text; no word has a capital.
END = b"E"

_SHORT_TOKEN = 24
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# 32 MB, which suits 20 million keys. A fuller filter lets more through to be shuffled; no count changes.
MAX_FILTER_SLOTS = 1 << 22
_KEYS_PER_SLOT = 5

# A task holds about this many keys at a time, whether it packs them or gets them.
KEYS_AT_ONCE = 1_000_000

# Keys are looked up in this many equal parts, so that only one part's shuffles need be on disk.
LOOKUP_PARTS = 4
WANTED_KEYS = "n_texts int, n_keys long" + "".join(
    f", keys{part} binary, repeats{part} binary, owners{part} binary"
    for part in range(LOOKUP_PARTS)
)

Arrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter in which a key sets three bits of one 64-bit slot."""

    slots: np.ndarray

    @classmethod
    def of(cls, table: DataFrame) -> KeyBloomFilter:
        """Of every ``key`` in a stored table, sized by their number."""
        slots = np.zeros(
            min(table.count() // _KEYS_PER_SLOT + 1, MAX_FILTER_SLOTS), np.uint64
        )
        slot = _key_range_id(len(slots)).cast("int")
        bits = " | ".join(
            f"shiftleft(1L, int(key >> {shift} & 63))" for shift in (0, 6, 12)
        )
        filled = table.groupBy(slot).agg(expr(f"bit_or({bits})")).toArrow()
        slots[filled[0].to_numpy()] = filled[1].to_numpy().view(np.uint64)
        return cls(slots)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        slots = self.slots.take(get_range_ids(keys, len(self.slots)))
        return (
            slots >> (keys & 63)
            & slots >> (keys >> 6 & 63)
            & slots >> (keys >> 12 & 63)
            & 1
            == 1
        )


@dataclass(frozen=True)
class TokenBatch:
    """The ``edges`` at which tokens start and end in the ``letters`` of a batch, and the first of each text."""

    letters: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenBatch:
        """A-Z are lower-cased, words end at ASCII white space, and ``END`` follows each text."""
        ending = b" " + END + b" "
        contents = as_bytes(texts)
        letters = np.frombuffer(
            ending.join([*map(bytes.lower, contents), b" " * 8]), np.uint8
        )
        is_space = (letters == ord(" ")) | (
            letters - ord("\t") <= ord("\r") - ord("\t")
        )
        edges = np.flatnonzero(np.diff(is_space, prepend=True))
        bounds = np.cumsum([0, *(len(text) + len(ending) for text in contents)])
        return cls(letters, edges, np.searchsorted(edges[::2], bounds))

    @classmethod
    def each(cls, words: pa.Array) -> TokenBatch:
        """Each value as one token, unchanged."""
        data, offsets = unpack_binary(words)
        return cls(
            np.frombuffer(data + b" " * 8, np.uint8),
            offsets.repeat(2)[1:-1],
            np.arange(len(offsets)),
        )

    def keys(self) -> np.ndarray:
        """A hash of each token. Short ones are hashed all at once, eight bytes at a time."""
        starts, ends = self.edges.reshape(-1, 2).T
        eights = np.ndarray(len(self.letters) - 7, "<u8", self.letters, strides=1)
        keys, sizes, unfinished = (
            np.zeros(len(starts), np.uint64),
            ends - starts,
            slice(None),
        )
        for done in range(0, _SHORT_TOKEN, 8):
            chunks = eights[starts[unfinished] + done] & _LOW_BYTES.take(
                sizes[unfinished] - done, mode="clip"
            )
            keys[unfinished] = combine_keys(
                keys[unfinished] + sizes[unfinished].view(np.uint64), chunks
            )
            unfinished = np.flatnonzero(sizes > done + 8)
        keys[unfinished] = hash_values(
            [self.letters[starts[token] : ends[token]] for token in unfinished]
        )
        return keys

    def words(self) -> WordBatch:
        """The tokens by their spelling."""
        words_and_gaps = pack_binary(self.letters, self.edges)
        return WordBatch.of(
            words_and_gaps.take(np.arange(0, len(words_and_gaps), 2)), self.offsets
        )

    def within_texts(self, is_wanted: np.ndarray, length: int) -> np.ndarray:
        """The wanted places from which ``length`` tokens stay within one text; ``is_wanted`` is used up."""
        crossing = (self.offsets[1:, None] - np.arange(1, length)).ravel()
        is_wanted[crossing[(crossing >= 0) & (crossing < len(is_wanted))]] = False
        return np.flatnonzero(is_wanted)


def combine_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """The keys of the sequences with these two parts."""
    return mix64(contexts * 0x9E3779B97F4A7C15 + suffixes)


def get_range_ids(keys: np.ndarray, n_ranges: int) -> np.ndarray:
    """Which of as many equal, ascending ranges each key is in."""
    return ((keys >> 32) * n_ranges >> 32).view(np.int64)


def find_frequent_sequences(
    texts: DataFrame, shorter: DataFrame, length: int, least: int, n_tokens: int
) -> DataFrame:
    """The ``key``, ``context``, ``suffix`` and ``count`` of each sequence of ``length`` that occurs ``least`` times.

    ``shorter`` has the ``key`` of every such sequence of one token less, and the texts have ``n_tokens``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(KeyBloomFilter.of(shorter))
    n_ranges = n_tokens // KEYS_AT_ONCE + 1

    def candidates(piece: pa.RecordBatch) -> Arrays:
        tokens = TokenBatch.of(piece["text"])
        keys = tokens.keys()
        for _ in range(length - 2):
            keys = combine_keys(keys[:-1], keys[1:])
        frequent = shared.value.may_hold(keys)
        starts = tokens.within_texts(frequent[:-1] & frequent[1:], length)
        return {
            "context": keys[starts],
            "suffix": keys[starts + 1],
            "count": np.ones(len(starts), np.uint32),
        }

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for gathered in _rebatch(map(candidates, split_batches(batches))):
            yield _pack_by_range(*_merged(gathered, least=1), n_ranges)

    def counted(one_range: pa.Table) -> pa.Table:
        parts = {
            name: _unpack_column(one_range, name, np.uint64)
            for name in ("context", "suffix")
        }
        keys, found = _merged(
            parts
            | {"count": _unpack_column(one_range, "count", np.uint32).astype(np.int64)},
            least,
        )
        return pa.table(
            {
                name: values.view(np.int64)
                for name, values in {"key": keys, **found}.items()
            }
        )

    ranges = map_batches(
        texts, packed, "range_no long, context binary, suffix binary, count binary"
    )
    return ranges.groupBy("range_no").applyInArrow(
        counted, "key long, context long, suffix long, count long"
    )


def build_lookup_keys(keys: np.ndarray, owners: np.ndarray, n_texts: int) -> dict:
    """The ``WANTED_KEYS`` columns of a batch of texts, of which text ``owners[i]`` holds ``keys[i]``.

    The first row speaks for the batch: it has each key once, how often it occurs, and in which texts.
    """
    order = np.argsort(keys)
    keys = keys[order]
    owners = owners[order].astype(np.min_scalar_type(n_texts))
    firsts = _first_occurrence_indices(keys)
    bounds = np.append(firsts, len(keys))
    keys = keys[firsts]
    after_first = np.arange(n_texts + 1).clip(max=1)
    edges = np.searchsorted(
        get_range_ids(keys, LOOKUP_PARTS), np.arange(LOOKUP_PARTS + 1)
    )
    made = {
        "n_texts": np.diff(after_first) * n_texts,
        "n_keys": np.diff(after_first) * len(keys),
    }
    for part, (start, end) in enumerate(pairwise(edges)):
        repeats = np.diff(bounds[start : end + 1]).astype(np.uint32)
        held = {
            "keys": keys[start:end],
            "repeats": repeats,
            "owners": owners[bounds[start] : bounds[end]],
        }
        made |= {
            f"{name}{part}": pack_binary(values, after_first * values.nbytes)
            for name, values in held.items()
        }
    return made


def sum_lookup_values(
    rows: DataFrame, table: DataFrame, value: str
) -> Iterator[DataFrame]:
    """For each part of the keys, by ``row_no``, the sum of ``value`` over the occurrences of ``table``'s keys.

    ``rows`` are stored :func:`wanted_keys`, with consecutive ``row_no`` within a batch. ``table`` has each
    ``key`` once. A batch asks for a key once, however often it occurs, so no key overloads its range.
    """
    batches = rows.where("n_texts > 0").withColumnRenamed("row_no", "batch")
    n_ranges = (
        batches.agg(total(col("n_keys"))).first()[0] + table.count()
    ) // KEYS_AT_ONCE + 1

    def asked(stored: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for some in stored:
            for batch, keys in zip(some["batch"].to_pylist(), as_bytes(some["keys"])):
                keys = np.frombuffer(keys, np.uint64)
                packed = _pack_by_range(keys, {"keys": keys}, n_ranges)
                yield packed | {"batch": np.full(len(packed["range_no"]), batch)}

    def answered(questions: pa.Table, known: pa.Table) -> pa.Table:
        keys, offsets = unpack_binary(questions["keys"].combine_chunks())
        places = pc.index_in(
            np.frombuffer(keys, np.int64), known["key"].combine_chunks()
        )
        found = known["value"].combine_chunks().take(places).fill_null(0).to_numpy()
        values = pack_binary(found, offsets).cast(questions["keys"].type)
        return questions.select(["batch", "range_no"]).append_column("found", values)

    def summed(batch: pa.Table, answers: pa.Table) -> pa.Table:
        first = batch["batch"][0].as_py()
        n_texts = batch["n_texts"][0].as_py()
        found = _unpack_column(answers.sort_by("range_no"), "found", np.float64)
        owners = _unpack_column(batch, "owners", np.min_scalar_type(n_texts))
        sums = np.bincount(
            owners, found.repeat(_unpack_column(batch, "repeats", np.uint32)), n_texts
        )
        return pa.table(
            {"row_no": first + np.arange(n_texts), value: sums.astype(np.float64)}
        )

    for part in range(LOOKUP_PARTS):
        wanted = batches.selectExpr("batch", f"keys{part} AS keys")
        questions = map_batches(
            wanted, asked, "batch long, range_no long, keys binary"
        ).groupBy("range_no")
        known = table.where(_key_range_id(LOOKUP_PARTS) == part)
        known = known.select(
            _key_range_id(n_ranges).alias("range_no"), "key", col(value).alias("value")
        )
        answers = questions.cogroup(known.groupBy("range_no"))
        answers = answers.applyInArrow(
            answered, "batch long, range_no long, found binary"
        ).groupBy("batch")
        places = batches.selectExpr(
            "batch", "n_texts", f"repeats{part} AS repeats", f"owners{part} AS owners"
        )
        yield places.groupBy("batch").cogroup(answers).applyInArrow(
            summed, f"row_no long, {value} double"
        )


def _key_range_id(n_ranges: int) -> Column:
    """:func:`range_of` for the column ``key``."""
    return shiftright(shiftrightunsigned("key", 32) * n_ranges, 32)


def _first_occurrence_indices(ascending_keys: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(ascending_keys), bool)
    is_first[1:] = ascending_keys[1:] != ascending_keys[:-1]
    return np.flatnonzero(is_first)


def _rebatch(batches: Iterable[Arrays]) -> Iterator[Arrays]:
    """The same columns in batches of about ``KEYS_AT_ONCE``."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for name, values in batch.items():
            held[name].append(values)
        size += len(values)
        if size >= KEYS_AT_ONCE:
            yield {name: np.concatenate(held.pop(name)) for name in batch}
            size = 0
    if held:
        yield {name: np.concatenate(parts) for name, parts in held.items()}


def _merged(candidates: Arrays, least: int) -> tuple[np.ndarray, Arrays]:
    """The ascending keys whose counts add up to ``least``, and for each one candidate with that sum."""
    keys = combine_keys(candidates["context"], candidates["suffix"])
    order = np.argsort(keys)
    keys = keys[order]
    firsts = _first_occurrence_indices(keys)
    sums = np.add.reduceat(
        candidates["count"][order], firsts, dtype=candidates["count"].dtype
    )
    kept = firsts[sums >= least]
    parts = {name: candidates[name][order[kept]] for name in ("context", "suffix")}
    return keys[kept], parts | {"count": sums[sums >= least]}


def _pack_by_range(ascending_keys: np.ndarray, columns: Arrays, n_ranges: int) -> dict:
    ranges = get_range_ids(ascending_keys, n_ranges)
    edges = np.flatnonzero(np.diff(ranges, prepend=-1, append=n_ranges))
    packed = {
        name: pack_binary(values, edges * values.itemsize)
        for name, values in columns.items()
    }
    return {"range_no": ranges[edges[:-1]], **packed}


def _unpack_column(rows: pa.Table, name: str, dtype: type) -> np.ndarray:
    return np.frombuffer(
        b"".join(unpack_binary(chunk)[0] for chunk in rows[name].chunks), dtype
    )
