"""Removal of byte strings that occurred earlier in the corpus, by sorted suffixes.

Every window of a fixed length has an anchor: the run of bytes in it with the
smallest hash.  Equal windows have equal anchors at the same place, so only
anchors travel.  An anchor whose surroundings equal earlier ones settles all
of its windows at once.  Where surroundings differ, the suffixes that start at
equal anchors are sorted.  Two suffixes are compared by a binary search over
prefix hashes for the length that they share, and that length is then verified
on the bytes.

An anchor with more surroundings than a task can sort is left to a digest of
each window, whose earliest place is found by an aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.llm.hash_filter import build_filter, may_hold
from tideway.llm.words import mix, text_bytes
from tideway.session import checkpoint_root

#: Windows that one call anchors.
BLOCK = 1 << 20
_BASE = 0x2545F4914F6CDD1D
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
#: Keeps numbers apart from bytes when both are mixed into one hash.
_FAR = np.uint64(1 << 48)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base % (1 << 64), dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = (_powers(b, BLOCK + 4096) for b in (_BASE, pow(_BASE, -1, 1 << 64)))


class PrefixHashes:
    """Hash of any part of a string, from polynomial hashes of its prefixes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[data] * _UP[: len(data)], out=self.sums[1:])

    def parts(self, start, stop):
        return (self.sums[stop] - self.sums[start]) * _DOWN[start]


def anchors(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor hash, hash of the surroundings, first and last window, and place of each anchor."""
    run = max(1, length * 9 // 25)
    reach = length - run + 1
    for at in range(0, len(data) - length + 1, BLOCK):
        part = data[at: at + BLOCK + length - 1]
        hashes = PrefixHashes(part)
        start = np.arange(len(part) - run + 1)
        least = (mix(hashes.parts(start, start + run)) & ~np.uint64((1 << 21) - 1)) | start.astype(np.uint64)
        have = 1
        while 2 * have <= reach:  # the smallest of ever longer ranges
            least, have = np.minimum(least[:-have], least[have:]), 2 * have
        if have < reach:
            more = reach - have
            least = np.minimum(least[:-more], least[more:])
        place = (least & np.uint64((1 << 21) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        last = np.append(first[1:], len(place)) - 1
        place = place[first]
        around = mix(hashes.parts(first, last + length) + mix((place - first).astype(np.uint64) + _FAR))
        yield mix(hashes.parts(place, place + run)), around + (last - first).astype(np.uint64), first + at, last + at, place + at


def _anchored(docs: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """All anchors: (anchor, around, doc, first, size), where size counts the windows."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, owner = [], []
                for k, data in enumerate(text_bytes(part.column(1))):
                    for a, c, first, last, _ in anchors(data, length):
                        rows.append((a.view(np.int64), c.view(np.int64), first, last - first + 1))
                        owner.append(np.full(len(a), k))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(np.concatenate(x)) for x in list(zip(*rows))[:2]), part.column(0).take(pa.array(np.concatenate(owner))),
                         *(pa.array(np.concatenate(x).astype(np.int32)) for x in list(zip(*rows))[2:])],
                        ["anchor", "around", "doc", "first", "size"])

    return docs.select(key, text).mapInArrow(found, f"anchor long, around long, doc {dict(docs.dtypes)[key]}, first int, size int")


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of anchors in order: repeated surroundings (settled), and firsts that differ from others (open).

    Only the last row and the first of the last anchor are kept between
    batches, however often an anchor occurs.
    """
    held = None  # the last row of the batches before, as one-row columns, and what is known about it
    waiting = None  # the only surroundings of the last anchor so far, not yet written
    for batch in batches:
        a, c = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        before_a = np.concatenate(([held[0] if held else 0], a[:-1]))
        before_c = np.concatenate(([held[1] if held else 0], c[:-1]))
        same_a = a == before_a
        if not held and len(a):
            same_a[0] = False
        again = same_a & (c == before_c)
        differs = same_a & ~again  # a second or later kind of surroundings of its anchor
        # The first kind is open too as soon as there is a second one.
        edge = np.flatnonzero(~same_a)
        group = np.cumsum(~same_a)
        several = np.zeros(len(edge) + 1, dtype=bool)
        several[group[differs]] = True
        open_ = differs.copy()
        open_[edge] = several[group[edge]]
        flags = pa.array(np.where(again, 0, 1)[again | open_].astype(np.int8))
        yield pa.RecordBatch.from_arrays([*batch.filter(pa.array(again | open_)).columns, flags], [*batch.schema.names, "open"])
        if waiting is not None and several[0]:
            yield pa.RecordBatch.from_arrays([*waiting.columns, pa.array([1], pa.int8())], [*batch.schema.names, "open"])
            waiting = None
        if len(a):
            if len(edge):
                waiting = None if several[-1] else batch.slice(int(edge[-1]), 1)
            held = (a[-1], c[-1])


def _mark(owner: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for a window's document, given as a hash, and its place."""
    return mix(owner.view(np.uint64) + mix(first.astype(np.uint64)))


def _contexts(docs: DataFrame, open_: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """Bytes around each open anchor: (anchor, doc, first, size, place, text).

    A filter of fixed size picks the anchors, so a few others come along; they
    change nothing but the work.
    """
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = _mark(batch.column(0).to_numpy(), batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(marks.view(np.int64))], ["mark"])

    marks = open_.select(F.xxhash64("doc"), "first").mapInArrow(marked, "mark long")
    held = docs.sparkSession.sparkContext.broadcast(build_filter(marks, "mark"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = held.value
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                owners, rows = part.column(1).to_numpy(), []
                for k, data in enumerate(text_bytes(part.column(2))):
                    for a, _, first, last, place in anchors(data, length):
                        for n in np.flatnonzero(may_hold(bits, _mark(owners[k: k + 1], first))):
                            rows.append((int(a[n].view(np.int64)), k, int(first[n]), int(last[n] - first[n] + 1), int(place[n] - first[n]),
                                         data[first[n]: last[n] + length].tobytes()))
                if rows:
                    a, k, first, size, place, around = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(a, pa.int64()), part.column(0).take(pa.array(k)), *(pa.array(x, pa.int32()) for x in (first, size, place)),
                         pa.array(around, pa.binary())], ["anchor", "doc", "first", "size", "place", "text"])

    return docs.select(key, F.xxhash64(key), text).mapInArrow(
        found, f"anchor long, doc {dict(docs.dtypes)[key]}, first int, size int, place int, text binary")


class Suffixes:
    """Suffixes of many short strings, compared many at a time through their prefix hashes."""

    def __init__(self, texts: np.ndarray, ends: np.ndarray, starts: np.ndarray):
        """``texts`` has a string in each row, which ends at ``ends``; its suffix begins at ``starts``."""
        self.texts, self.ends, self.starts = texts, ends, starts
        self.sums = np.zeros((len(texts), texts.shape[1] + 1), dtype=np.uint64)
        np.cumsum(_BYTES[texts] * _UP[: texts.shape[1]], axis=1, out=self.sums[:, 1:])

    def hashes(self, row: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.sums[row, stop] - self.sums[row, start]) * _DOWN[start]

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bytes that the suffixes of rows a and b have in common at their start, by binary search."""
        i, j = self.starts[a], self.starts[b]
        low, high = np.zeros(len(a), np.int64), np.minimum(self.ends[a] - i, self.ends[b] - j)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.hashes(a, i, i + middle) == self.hashes(b, j, j + middle)
            low, high = np.where(same, middle, low), np.where(same, high, np.minimum(middle - 1, high))
            low = np.minimum(low, high)
        return low

    def _next(self, row: np.ndarray, shared: np.ndarray) -> np.ndarray:
        at = self.starts[row] + shared
        return np.where(at < self.ends[row], self.texts[row, np.minimum(at, self.texts.shape[1] - 1)].astype(np.int64), -1)

    def below(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether the suffix of a comes before that of b, or equals it where that counts."""
        same = self.shared(a, b)
        x, y = self._next(a, same), self._next(b, same)
        return (x < y) | (or_equal & (x == y))

    def order(self, group: np.ndarray) -> np.ndarray:
        """Merge sort of the suffixes within each group; rows of a group are neighbours."""
        n = len(group)
        first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        count = np.diff(np.append(first, n))
        begin, size = np.repeat(first, count), np.repeat(count, count)
        order, width = np.arange(n), 1
        while width < count.max(initial=0):
            at = np.flatnonzero(size > width)  # groups that still have runs to merge
            within = at - begin[at]
            run = within // width
            low = np.minimum(begin[at] + (run ^ 1) * width, begin[at] + size[at])
            high = np.minimum(low + width, begin[at] + size[at])
            start, right = low.copy(), run % 2 == 1
            while len(busy := np.flatnonzero(low < high)):
                middle = (low[busy] + high[busy]) // 2
                less = self.below(order[middle], order[at[busy]], right[busy])
                low[busy] = np.where(less, middle + 1, low[busy])
                high[busy] = np.where(less, high[busy], middle)
            new = order.copy()
            new[begin[at] + run // 2 * 2 * width + within % width + low - start] = order[at]
            order, width = new, 2 * width
        return order


def repeated_windows(group: np.ndarray, texts: np.ndarray, ends: np.ndarray, places: np.ndarray, sizes: np.ndarray,
                     length: int) -> np.ndarray:
    """Which windows of each context came before, as a table of contexts and windows.

    Contexts with equal anchors form a group, in order of their place in the
    corpus.  Their suffixes from the anchor on are sorted, so those that share
    the part of a window after the anchor are neighbours.  The part before
    the anchor is told apart by its hash.  Bytes that two hashes call equal
    are compared at last.
    """
    suffixes = Suffixes(texts, ends, places)
    order = suffixes.order(group)
    shared = np.zeros(len(order), dtype=np.int64)
    near = np.flatnonzero(group[order][1:] == group[order][:-1]) + 1
    shared[near] = suffixes.shared(order[near - 1], order[near])
    column = np.arange(texts.shape[1])

    def equal(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Whether count bytes from i in rows a are those from j in rows b."""
        wide = column[: count.max(initial=0)]
        x, y = (texts[r[:, None], np.minimum(s[:, None] + wide, texts.shape[1] - 1)] for r, s in ((a, i), (b, j)))
        return ((x == y) | (wide >= count[:, None])).all(axis=1)

    out = np.zeros((len(order), int(sizes.max(initial=0))), dtype=bool)
    sound = equal(order[near - 1], order[near], places[order[near - 1]], places[order[near]], shared[near]).all()
    checked = np.full(len(order), False)
    for before in range(int(places.max(initial=-1)), -1, -1):  # bytes of the window before its anchor
        block = np.empty(len(order), dtype=np.int64)
        block[order] = np.cumsum(shared < length - before)
        start = places - before
        has = np.flatnonzero((start >= 0) & (start < sizes))
        left = mix(suffixes.hashes(has, start[has], places[has]) + mix(block[has].astype(np.uint64) + _FAR))
        turn = np.argsort(left, kind="stable")
        same = np.flatnonzero(left[turn][1:] == left[turn][:-1])
        one, two = has[turn[same]], has[turn[same + 1]]
        out[two, start[two]] = True
        fresh = ~checked[two]  # the longest part before the anchor; shorter ones lie within it
        one, two = one[fresh], two[fresh]
        sound = sound and equal(one, two, start[one], start[two], np.full(len(one), before)).all()
        checked[two] = True
    if not sound:
        raise ArithmeticError("two different strings have one 64-bit hash; run again with another base")
    return out


def _sorted_contexts(length: int, most: int = 20_000):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def done(part: pa.RecordBatch) -> pa.RecordBatch:
            group, first, size, place = (part.column(k).to_numpy() for k in (0, 2, 3, 4))
            offsets = np.frombuffer(part.column(5).buffers()[1], np.int32)[part.column(5).offset:][: len(part) + 1].astype(np.int64)
            flat = np.frombuffer(part.column(5).buffers()[2], np.uint8)
            ends = np.diff(offsets)
            texts = flat[np.minimum(offsets[:-1, None] + np.arange(ends.max()), len(flat) - 1)]
            gone = repeated_windows(group, texts, ends, place.astype(np.int64), size.astype(np.int64), length)
            edge = np.diff(np.pad(gone, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (row, start), (_, stop) = np.nonzero(edge == 1), np.nonzero(edge == -1)
            return pa.RecordBatch.from_arrays(
                [part.column(1).take(pa.array(row)), pa.array((first[row] + start).astype(np.int32)), pa.array((stop - start).astype(np.int32))],
                ["doc", "first", "size"])

        for batch in batches:
            held = batch if held is None else pa.concat_batches([held, batch])
            if len(held) >= most:
                group = held.column(0).to_numpy()
                stop = int(np.searchsorted(group, group[-1]))  # the last group may go on
                if stop:
                    yield done(held.slice(0, stop))
                    held = held.slice(stop)
        if held is not None and len(held):
            yield done(held)

    return found


def _windows(contexts: DataFrame, length: int) -> DataFrame:
    """A digest of every window in the contexts: (digest, doc, first)."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                first, size = (part.column(k).to_numpy() for k in (1, 2))
                row = np.repeat(np.arange(len(size)), size)
                start = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
                digests = [hashlib.blake2b(data[k: k + length], digest_size=16).digest()
                           for data, n in zip(part.column(3).to_pylist(), size.tolist()) for k in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests, pa.binary()), part.column(0).take(pa.array(row)), pa.array((first[row] + start).astype(np.int32))],
                    ["digest", "doc", "first"])

    return contexts.select("doc", "first", "size", "text").mapInArrow(
        found, f"digest binary, doc {dict(contexts.dtypes)['doc']}, first int")


def _later_windows(windows: DataFrame) -> DataFrame:
    """Windows that have an equal one before them: (doc, first, size)."""
    earliest = (windows.groupBy("digest").agg(F.min(F.struct("doc", "first")).alias("earliest"), F.count("*").alias("n"))
                .filter("n > 1").select("digest", "earliest"))
    return (windows.join(earliest, "digest").filter(F.struct("doc", "first") > F.col("earliest"))
            .select("doc", "first", F.lit(1).alias("size")))


def remove_repeats(docs: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text", most: int = 50_000) -> DataFrame:
    """Each document without the bytes that repeat earlier ones: (key, n_bytes, n_removed, n_spans, kept).

    A byte goes if a string of ``length`` bytes that covers it also starts
    earlier: in a document with a smaller key, or further up in the same one.
    Strings are judged on the input.  ``kept`` holds the remaining bytes.  A
    null text counts as empty; shorter texts stay whole.  Keys must be unique
    and not null.  Up to ``most`` different surroundings of an anchor are sorted
    in one task; those of a more common anchor are spread over all tasks.
    """
    checkpoint_root(docs.sparkSession)
    kind = dict(docs.dtypes)[key]
    order = ["anchor", "around", "doc", "first"]
    judged = (_anchored(docs, key, text, length).repartition("anchor").sortWithinPartitions(*order)
              .mapInArrow(_settle, f"anchor long, around long, doc {kind}, first int, size int, open tinyint").checkpoint())
    open_ = judged.filter("open = 1")
    common = open_.groupBy("anchor").agg(F.count("*").alias("n")).filter(F.col("n") > most).select("anchor").checkpoint()
    spread = not common.isEmpty()
    few = open_.join(F.broadcast(common), "anchor", "left_anti") if spread else open_
    contexts = _contexts(docs, few, key, text, length)
    if spread:  # the filter may bring some of them along
        contexts = contexts.join(F.broadcast(common), "anchor", "left_anti").select(*contexts.columns)
    more = (contexts.repartition("anchor").sortWithinPartitions("anchor", "doc", "first")
            .mapInArrow(_sorted_contexts(length), f"doc {kind}, first int, size int"))
    if spread:
        around = _contexts(docs, open_.join(F.broadcast(common), "anchor", "left_semi"), key, text, length)
        more = more.unionByName(_later_windows(_windows(around, length).checkpoint()))
    spans = (judged.filter("open = 0").select("doc", "first", "size").unionByName(more)
             .groupBy("doc").agg(F.collect_list(F.struct("first", "size")).alias("spans")).checkpoint())
    held = docs.sparkSession.sparkContext.broadcast(build_filter(spans.select(F.xxhash64("doc").alias("h")), "h"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts as bytes, apart by whether a span may belong to them."""
        for batch in batches:
            hit = may_hold(held.value, batch.column(1).to_numpy().view(np.uint64))
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(hit[at: at + 256]), pa.array([x.tobytes() for x in text_bytes(part.column(2))], pa.binary())],
                    ["doc", "hit", "text"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data, spans in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer(data.as_buffer(), np.uint8)
                edges = np.zeros(len(data) + 1, dtype=np.int32)
                if spans.is_valid:
                    first, size = (spans.values.field(k).to_numpy() for k in (0, 1))
                    np.add.at(edges, first, 1)
                    np.add.at(edges, first + size + length - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                starts = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), starts, data[~gone].tobytes()))
            n, removed, runs, kept = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                [key, "n_bytes", "n_removed", "n_spans", "kept"])

    shape = f"`{key}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    texts = docs.select(key, F.xxhash64(key), text).mapInArrow(whole, f"doc {kind}, hit boolean, text binary")
    touched = texts.filter("hit").join(spans, "doc", "left").select("doc", "text", "spans").mapInArrow(cut, shape)
    zero = F.lit(0).cast("long")
    rest = texts.filter("not hit").select(F.col("doc").alias(key), F.octet_length("text").cast("long").alias("n_bytes"),
                                          zero.alias("n_removed"), zero.alias("n_spans"), F.col("text").alias("kept"))
    return touched.unionByName(rest)
