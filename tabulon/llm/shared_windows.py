"""Finding every window of a text that also occurs elsewhere, without comparing all windows.

A text is a row of symbols (bytes or words), a window some consecutive ones.
Equal windows have the same smallest hash among their short runs of symbols, at
the same place; that run is their anchor.  So three slim steps suffice:

1. hash the anchors of all texts (about one per half window) and note in a
   bitmap of fixed size which occur twice or more;
2. around those, take the windows in groups of a few neighbours.  All windows of
   a group share a core, and two texts can only share windows of a group if they
   have the same core.  What lies beside the core (its sides) tells windows apart;
3. count equal groups and let a matcher (a Lempel-Ziv parse or a suffix array)
   compare the sides of each core that occurs twice.  Of equal groups it sees two.
   The windows of very common cores are dealt out one by one first, so that no
   block outgrows a task.

Texts are never shuffled, only hashes and sides.  A bit set by chance in a bitmap
adds work, never a match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.tables import keep, spread

#: Bits of the map of repeated anchors (16 MB), whatever the size of the corpus.
MAP_BITS = 1 << 27
#: Groups of one core that a matcher compares in memory; cores with more are dealt out window by window.
BLOCK_KINDS = 5_000
#: Symbols of a text that are hashed at a time.
_SEGMENT = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_LOW = np.uint64((1 << 20) - 1)
_TEXT_KEY = ["text_a", "text_b"]

#: (cores, sides, lengths of left and right side) -> which windows equal one of another row.
Matcher = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Windows:
    """``size`` symbols per window, ``gram`` per anchor, ``group`` neighbours compared together (at most 63)."""

    size: int
    gram: int
    group: int


def _mix(codes: np.ndarray) -> np.ndarray:
    codes = codes ^ codes >> np.uint64(32)
    codes = codes * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ codes >> np.uint64(29)


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse."""
    both = (_BASE, pow(_BASE, -1, 1 << 64))
    return tuple(np.cumprod(np.full(n, b, np.uint64)) for b in both)


@cache
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)


class _Runs:
    """Hashes of runs of symbols of one segment, from one row of prefix sums."""

    def __init__(self, symbols: np.ndarray):
        codes = _byte_codes()[symbols] if symbols.dtype == np.uint8 else symbols
        # One table for all segments: a segment and its margins are never longer.
        powers, self.inverse = _powers(_SEGMENT + 4096)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers[: len(codes)])])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def _anchors(runs: _Runs, first: int, last: int, shape: Windows) -> tuple[np.ndarray, ...]:
    """Anchors of the windows that start in [first, last): place, first and last such window, hash."""
    starts = np.arange(first, last + shape.size - shape.gram)
    codes = runs(starts, starts + shape.gram)
    ranked = codes & ~_LOW | np.arange(len(codes), dtype=np.uint64)
    places = (_sliding_min(ranked, shape.size - shape.gram + 1) & _LOW).astype(np.int64)
    cuts = np.flatnonzero(np.diff(places)) + 1
    low = np.concatenate([[0], cuts])
    high = np.concatenate([cuts - 1, [len(places) - 1]])
    return places[low] + first, low + first, high + first, codes[places[low]]


def _segments(symbols: np.ndarray, shape: Windows) -> Iterator[tuple[int, _Runs, int, int]]:
    """(offset, hashes, first, last) so that the window starts [first, last) of all segments are those of the text."""
    n = len(symbols) - shape.size + 1
    for at in range(0, n, _SEGMENT):
        end = min(n, at + _SEGMENT)
        offset = max(0, at - shape.group)
        yield offset, _Runs(symbols[offset : end + shape.size + shape.group]), at - offset, end - offset


def anchor_codes(symbols: np.ndarray, shape: Windows) -> np.ndarray:
    found = [_anchors(runs, first, last, shape)[3] for _, runs, first, last in _segments(symbols, shape)]
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def window_groups(symbols: np.ndarray, shape: Windows, repeated: np.ndarray) -> tuple[np.ndarray, ...]:
    """Groups of windows around repeated anchors: last window start, core hash, hash of all, side lengths."""
    n, reach, tops, cores, kinds = len(symbols), shape.group - 1, [], [], []
    for offset, runs, first, last in _segments(symbols, shape):
        place, low, high, codes = _anchors(runs, first, last, shape)
        shared = _marked(codes, repeated)
        if not len(shared):
            continue
        place, nearest, furthest = place[shared], (place - high)[shared] // shape.group, (place - low)[shared] // shape.group
        each = furthest - nearest + 1
        within = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        top = np.unique(np.repeat(place, each) - shape.group * (np.repeat(nearest, each) + within))
        core_end = top - reach + shape.size
        left, right = np.maximum(0, top - reach), np.minimum(n - offset, top + shape.size)
        cores.append(runs(top, core_end))
        lengths = (top - left).astype(np.uint64) << np.uint64(8) | (right - core_end).astype(np.uint64)
        kinds.append(_mix(runs(left, right) + lengths * np.uint64(_BASE)))
        tops.append(top + offset)
    if not tops:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64))
    # Neighbouring segments may both hold a group at their border.
    top, one = np.unique(np.concatenate(tops), return_index=True)
    return top, np.concatenate(cores)[one], np.concatenate(kinds)[one], np.minimum(reach, top), np.minimum(reach, n - (top - reach + shape.size))


def group_sides(symbols: np.ndarray, top: np.ndarray, shape: Windows, symbol: type) -> np.ndarray:
    """The symbols beside the core of each group, as rows of ``symbol``; zeros outside the text."""
    reach, n = shape.group - 1, len(symbols)
    at = np.concatenate([top[:, None] - np.arange(reach, 0, -1), top[:, None] - reach + shape.size + np.arange(reach)], axis=1)
    return np.where((at >= 0) & (at < n), symbols[np.clip(at, 0, n - 1)], 0).astype(symbol)


def merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans that ``start`` and ``end``, both ascending, cover together."""
    new = np.concatenate([[True], start[1:] > end[:-1]]) if len(start) else np.zeros(0, bool)
    return start[new], end[np.concatenate([new[1:], [True]])] if len(start) else end


def _binary(rows: np.ndarray) -> pa.Array:
    """A binary column with the bytes of each row of a matrix."""
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(rows))])


def _distinct_texts(batch: pa.RecordBatch, symbols_of: Callable[[str], np.ndarray]) -> Iterator[tuple[int, int, np.ndarray]]:
    """(row, 1 or 2 for repeated, symbols) of each different text of a batch, so copies cost and send little."""
    rows: dict[tuple, list[int]] = {}
    for i, key in enumerate(zip(*(batch.column(c).to_numpy().tolist() for c in _TEXT_KEY), strict=True)):
        rows.setdefault(key, []).append(i)
    for same in rows.values():
        yield same[0], min(2, len(same)), symbols_of(batch.column("text")[same[0]].as_py())


def _bitmap(codes: DataFrame) -> np.ndarray:
    """Bitmap of the ``code`` column; it has one size, however many codes there are."""
    bit = F.col("code").bitwiseAND(F.lit(MAP_BITS - 1))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))
    # No more rows than the map has words.
    words = codes.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(one).alias("bits")).toArrow()
    bitmap = np.zeros(MAP_BITS // 64, np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bitmap


def _marked(codes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    bits = codes & np.uint64(MAP_BITS - 1)
    return np.flatnonzero(bitmap[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1))


def _repeated_anchors(texts: DataFrame, shape: Windows, symbols_of: Callable[[str], np.ndarray]) -> np.ndarray:
    """Bitmap of the anchors that occur twice or more."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.tile(anchor_codes(s, shape), n) for _, n, s in _distinct_texts(batch, symbols_of)]
            codes, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.record_batch({"code": codes.view(np.int64), "n": np.minimum(counts, 2)})

    codes = texts.mapInArrow(hashed, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    return _bitmap(codes.where("n > 1"))


def _run_hashes(rows: np.ndarray, group: int) -> np.ndarray:
    """Hash of each of the ``group`` windows of rows of left side, core and right side."""
    out = np.zeros((len(rows), group), np.uint64)
    for i in range(group):
        out = _mix(out * np.uint64(_BASE) + rows[:, i : i + group])
    return out


def windows_in_rows(cores: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Rows of left side, core (as one symbol) and right side; window i of a row is its symbols from i on, as many as windows."""
    half = sides.shape[1] // 2
    return np.concatenate([sides[:, :half], cores[:, None], sides[:, half:]], axis=1)


def valid_windows(left: np.ndarray, right: np.ndarray, group: int) -> np.ndarray:
    """Which windows of each row lie within their text."""
    at = np.arange(group)
    return (at >= group - 1 - left[:, None]) & (at <= right[:, None])


def _pack(windows: np.ndarray) -> np.ndarray:
    return (windows.astype(np.int64) << np.arange(windows.shape[1])).sum(axis=1)


def _settle(kinds: DataFrame, shape: Windows, symbol: type, matcher: Matcher, count_copies: bool) -> DataFrame:
    """(core, kind, windows): a bit for each window of a kind that also occurs elsewhere, -1 if all of them do."""
    group = shape.group

    def unpack(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        sides = np.frombuffer(b"".join(batch.column("sides").to_pylist()), symbol).reshape(batch.num_rows, -1).astype(np.uint64)
        # Zero stands for what lies outside the text.
        return batch.column("core").to_numpy().view(np.uint64), sides + np.uint64(1), batch.column("left").to_numpy(), batch.column("right").to_numpy()

    def block(batch: pa.RecordBatch) -> pa.RecordBatch:
        cores, sides, left, right = unpack(batch)
        copied, found = batch.column("n").to_numpy() > 1, np.zeros((len(cores), group), bool)
        if count_copies:
            found[copied] = True
        # Two copies stand for any number of them.
        rows = np.arange(len(cores)) if count_copies else np.repeat(np.arange(len(cores)), 1 + copied)
        near = cores[rows[1:]] == cores[rows[:-1]]
        several = rows[np.concatenate([[False], near]) | np.concatenate([near, [False]])]
        if len(several):
            # Both copies have the same windows.
            found[several] |= matcher(cores[several], sides[several], left[several], right[several])
        valid = valid_windows(left, right, group)
        windows = np.where((found | ~valid).all(axis=1), -1, _pack(found & valid))
        return pa.record_batch({"core": batch.column("core"), "kind": batch.column("kind"), "windows": windows})

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rest = batch if rest is None else pa.concat_batches([rest, batch])
            cores = rest.column("core").to_numpy()
            cuts = np.flatnonzero(np.diff(cores)) + 1
            if rest.num_rows >= BLOCK_KINDS and len(cuts):
                yield block(rest.slice(0, cuts[-1]))
                rest = rest.slice(cuts[-1])
        if rest is not None:
            yield block(rest)

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cores, sides, left, right = unpack(batch)
            valid = valid_windows(left, right, group)
            row, at = np.nonzero(valid)
            taken = batch.select(["core", "kind", "sides", "n"]).take(pa.array(row))
            codes = _run_hashes(windows_in_rows(cores, sides), group)[row, at].view(np.int64)
            yield taken.append_column("at", pa.array(at)).append_column("code", pa.array(codes)).append_column("valid", pa.array(_pack(valid)[row]))

    result = "core long, kind long, windows long"
    few = spread(kinds.where("NOT common").drop("common"), "core").sortWithinPartitions("core")
    matched = few.mapInArrow(match, result).where("windows != 0")
    windows = kinds.where("common").drop("common").mapInArrow(single, "core long, kind long, sides binary, n long, at long, code long, valid long")
    # A window's hash is the core of a block that holds this window alone.
    alone = windows.groupBy("code", "at").agg(F.sum("n").alias("n"), F.min("sides").alias("sides")).where("n > 1")
    left, right = (F.lit(group - 1) - F.col("at")).cast("int").alias("left"), F.col("at").cast("int").alias("right")
    blocks = alone.select(F.col("code").alias("core"), F.col("at").alias("kind"), "sides", left, right, "n")
    same = blocks.mapInArrow(match, result).where("windows != 0").select(F.col("core").alias("code"), F.col("kind").alias("at"))
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at").cast("int")))
    found = windows.drop("sides", "n").join(same, ["code", "at"]).groupBy("core", "kind").agg(bits.alias("bits"), F.max("valid").alias("valid"))
    return matched.union(found.select("core", "kind", F.when(F.col("bits") == F.col("valid"), F.lit(-1)).otherwise(F.col("bits")).alias("windows")))


def find_repeats(
    docs: DataFrame, shape: Windows, symbols_of: Callable[[str], np.ndarray], symbol: type, matcher: Matcher, count_copies: bool = False
) -> DataFrame:
    """``docs`` (with a non-null ``text``) and ``repeats``: the windows of each text that start anywhere else too.

    ``symbols_of`` gives a text's symbols as an array of ``symbol`` (np.uint8
    for bytes, np.uint64 for hashes).  :func:`covered` reads ``repeats``, which
    is null for a text without any.  Only what ``matcher`` finds is a repeat; with
    ``count_copies`` it is left out where groups are equal as a whole.
    """
    keyed = docs.withColumns({"text_a": F.xxhash64("text"), "text_b": F.xxhash64(F.lit(1), "text")})
    texts = keyed.select(*_TEXT_KEY, "text").where(F.octet_length("text") >= shape.size)
    repeated = docs.sparkSession.sparkContext.broadcast(_repeated_anchors(texts, shape, symbols_of))

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts = [], []
            for row, n, symbols in _distinct_texts(batch, symbols_of):
                top, core, kind, left, right = window_groups(symbols, shape, repeated.value)
                if not len(top):
                    continue
                start, end = top - left, np.minimum(len(symbols), top + shape.size)
                _, one, same, times = np.unique(_mix(core) ^ kind, return_index=True, return_inverse=True, return_counts=True)
                # One of the equal groups of a text goes to the matcher; the spans of all of them, joined, follow its result.
                again = np.flatnonzero(times[same] > 1)
                again = again[np.argsort(same[again], kind="stable")]
                new = np.ones(len(again), bool)
                new[1:] = (np.diff(same[again]) != 0) | (start[again[1:]] > end[again[:-1]])
                first, last = again[new], again[np.append(new[1:], True)[: len(new)]]
                sides, n = group_sides(symbols, top[one], shape, symbol), np.where(times > 1, 2, n)
                compared = [_binary(sides), pa.array(right[one].astype(np.int32)), pa.array(n)]
                repeated_here = [pa.nulls(len(first), t) for t in (pa.binary(), pa.int32(), pa.int64())]
                for of, until, columns in ((one, one, compared), (first, last, repeated_here)):
                    places = [pa.array(p.astype(np.int32)) for p in (start[of], end[until], left[of])]
                    parts.append([*places, *(pa.array(c[of].view(np.int64)) for c in (core, kind)), *columns])
                    rows.append(np.full(len(of), row))
            if parts:
                taken = batch.select(_TEXT_KEY).take(pa.array(np.concatenate(rows)))
                columns = [pa.concat_arrays(c) for c in zip(*parts, strict=True)]
                yield pa.record_batch([*taken.columns, *columns], names=[*_TEXT_KEY, "start", "end", "left", "core", "kind", "sides", "right", "n"])

    schema = "text_a long, text_b long, start int, end int, left int, core long, kind long, sides binary, right int, n long"
    groups = keep(texts.mapInArrow(grouped, schema), "window_groups")
    compared = groups.where("n IS NOT NULL")
    cores = compared.groupBy("core").agg(F.sum("n").alias("n"), F.min("kind").alias("kind"), F.max("kind").alias("last")).where("n > 1")
    mixed = F.col("kind") != F.col("last")
    cores = keep(cores.select("core", "kind", (mixed if count_copies else F.lit(True)).alias("matched"), (mixed & (F.col("n") > BLOCK_KINDS)).alias("common")), "window_cores")
    matched, common = (docs.sparkSession.sparkContext.broadcast(_bitmap(cores.where(c).select(F.col("core").alias("code")))) for c in ("matched", "common"))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            taken = batch.take(pa.array(_marked(batch.column("core").to_numpy().view(np.uint64), matched.value)))
            often = np.zeros(taken.num_rows, bool)
            often[_marked(taken.column("core").to_numpy().view(np.uint64), common.value)] = True
            yield taken.append_column("common", pa.array(often))

    parts = compared.select("core", "kind", "sides", "left", "right", "n")
    kinds = parts.mapInArrow(chosen, "core long, kind long, sides binary, left int, right int, n long, common boolean")
    kinds = kinds.groupBy("core", "kind", "sides", "left", "right", "common").agg(F.sum("n").alias("n"))
    settled = _settle(kinds, shape, symbol, matcher, count_copies)
    if count_copies:
        # Where a core has one kind only, all its windows are repeated.
        settled = settled.union(cores.where("NOT matched").select("core", "kind", F.lit(-1).cast("long").alias("windows")))
    marks = groups.select(*_TEXT_KEY, "start", "end", "left", "core", "kind").join(settled, ["core", "kind"])
    repeats = marks.groupBy(*_TEXT_KEY).agg(F.collect_set(F.struct("start", "end", "left", "windows")).alias("repeats"))
    return keyed.join(repeats, _TEXT_KEY, "left").select(*docs.columns, "repeats")


def covered(repeats: pa.StructScalar | None, n: int, shape: Windows) -> np.ndarray:
    """Which of a text's ``n`` symbols lie in a repeated window."""
    change = np.zeros(n + 1, np.int64)
    if repeats is not None and repeats.is_valid:
        start, end, left, windows = (repeats.values.field(c).to_numpy() for c in ("start", "end", "left", "windows"))
        whole = windows == -1
        row, at = np.nonzero(windows[~whole, None] >> np.arange(shape.group) & 1)
        first = (start + left)[~whole][row] - shape.group + 1 + at
        np.add.at(change, np.concatenate([start[whole], first]), 1)
        np.add.at(change, np.concatenate([end[whole], first + shape.size]), -1)
    return np.cumsum(change[:-1]) > 0
