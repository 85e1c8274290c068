"""Join of documents whose sets of word n-grams are similar, by partition signatures.

The n-grams of a document fall into numbered parts by their hash.  There are
more parts than similar sets of that size can differ in, so two similar sets
agree on at least one part as a whole.  Each part that a set fills is one
signature, and only documents with a common signature are candidates.

Candidates then pass two tests.  A parity sketch of a few bits per n-gram
gives a lower bound on how many n-grams differ and refutes most of them.  The
others are compared in full.

Copies with small edits share most of their signatures, so a large group of
them fills many large buckets.  Each member is therefore first compared with
one pivot of its buckets.  Members that such links hold together need no other
comparison among themselves, and a bucket with no one else in it is done.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.llm.components import connected_components, local_roots
from tideway.llm.hash_filter import build_filter, may_hold
from tideway.llm.tiles import spread_tiles, tile_count, tile_pairs
from tideway.llm.words import hash_ngrams, hash_words, mix, text_bytes
from tideway.session import checkpoint_root

#: Ratio between the bounds of neighbouring size bands.
BAND = 1.5
#: Parts beyond those that similar sets need, so that empty parts need no signature.
SPARE = 0.15
#: A signature with more documents than this is compared in tiles.
BUCKET = 32
#: Documents in a tile: of sketches, and of full sets.
SKETCH_TILE, TILE = 2048, 256


def ngram_set(data: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes of the n-grams of a text, in order."""
    found = np.sort(hash_ngrams(hash_words(data)[2], n))
    return found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) else found


def set_id(grams: np.ndarray) -> np.int64:
    """A number that equal sets share."""
    return mix(mix(grams + np.uint64(5)).sum(keepdims=True) + np.uint64(len(grams))).view(np.int64)[0]


def signatures(grams: np.ndarray, least: float) -> np.ndarray:
    """Signatures such that any two sets with a Jaccard similarity of ``least`` share one.

    For a smaller set of a elements, similar sets differ in at most
    (1 - least) / least * a elements.  A set signs in its own size band and, if
    it can be the larger one of a pair with the band below, in that band too.
    """
    size = len(grams)
    if not size:
        return np.zeros(0, dtype=np.int64)
    band = int(np.log(size) / np.log(BAND) + 1e-9)
    out = []
    for b in (band, band - 1, band - 2):
        if b < 0 or b < band and size * least > BAND ** (b + 1) + 1e-6:
            continue
        differ = int((1 - least) / least * BAND ** (b + 1) + 1e-6)
        spare = int(np.ceil(SPARE * (differ + 1)))
        parts = np.uint64(differ + 1 + spare)
        part = ((grams >> np.uint64(32)) * parts) >> np.uint64(32)
        first = np.concatenate(([0], np.flatnonzero(part[1:] != part[:-1]) + 1))
        filled = np.add.reduceat(mix(grams + np.uint64(77)), first)
        numbers = part[first]
        if int(parts) - len(first) > spare:  # so many empty parts that a pair might agree on nothing else
            empty = np.setdiff1d(np.arange(int(parts), dtype=np.uint64), numbers)
            numbers, filled = np.concatenate((numbers, empty)), np.concatenate((filled, np.zeros(len(empty), np.uint64)))
        out.append(mix(filled + mix(numbers + np.uint64(b << 40))))
    return np.concatenate(out).view(np.int64)


def parity_sketch(grams: np.ndarray) -> bytes:
    """One bit for each of many cells: whether an odd number of elements falls into it."""
    cells = max(64, 1 << int(2 * len(grams)).bit_length())
    return np.packbits(np.bincount((mix(grams) & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1).tobytes()


def _fold(sketch: np.ndarray, width: int) -> np.ndarray:
    while sketch.shape[-1] > width:
        half = sketch.shape[-1] // 2
        sketch = sketch[..., :half] ^ sketch[..., half:]
    return sketch


def _most_apart(a, b, least: float):
    """Elements that similar sets of these sizes can differ in."""
    return (1 - least) / (1 + least) * (a + b) + 1e-9


def describe_sets(docs: DataFrame, key: str, text: str, n: int) -> DataFrame:
    """Size, number and sketch of the n-gram set of each whole text: (doc, size, node, sketch)."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngram_set(data, n) for data in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_id(s) for s in sets], pa.int64()),
                 pa.array([parity_sketch(s) for s in sets], pa.binary())], ["doc", "size", "node", "sketch"])

    return docs.select(key, text).mapInArrow(described, f"doc {dict(docs.dtypes)[key]}, size long, node long, sketch binary")


def _signed(docs: DataFrame, text: str, n: int, least: float) -> DataFrame:
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal sets of one task sign once
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                found, nodes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for data in text_bytes(batch.column(0).slice(at, 256)):
                    grams = ngram_set(data, n)
                    node = set_id(grams)
                    if len(grams) and int(node) not in seen:
                        seen.add(int(node))
                        found.append(signatures(grams, least))
                        nodes.append(np.full(len(found[-1]), node))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(nodes))], ["signature", "node"])

    return docs.select(text).mapInArrow(signed, "signature long, node long")


def _bucket_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) of each small bucket; (signature, a, b) for member a and pivot b of large ones.  Rows come in order."""
    sign = node = np.zeros(0, np.int64)
    large = pivot = None  # signature and smallest node of the last bucket that is known to be large
    for batch in _with_end(batches):
        if batch is not None:
            sign = np.concatenate((sign, batch.column(0).to_numpy()))
            node = np.concatenate((node, batch.column(1).to_numpy()))
        new = np.ones(len(sign), dtype=bool)
        new[1:] = (sign[1:] != sign[:-1]) | (node[1:] != node[:-1])
        sign, node = sign[new], node[new]
        stop = len(sign)
        if batch is not None and stop:  # the last bucket may go on
            first = np.searchsorted(sign, sign[-1])
            stop = first if stop - first <= BUCKET and sign[-1] != large else stop
        now, members = sign[:stop], node[:stop]
        edge = np.flatnonzero(np.concatenate(([True], now[1:] != now[:-1]))) if stop else np.zeros(0, np.int64)
        count = np.diff(np.append(edge, stop))
        wide = np.repeat((count > BUCKET) | (now[edge] == large if large is not None else False), count)
        pivots = members[edge]
        if stop and now[0] == large:
            pivots[0] = pivot
        pivots = np.repeat(pivots, count)
        if wide.any():
            last = np.flatnonzero(wide)[-1]
            large, pivot = now[last], pivots[last]
        a, b = [], []
        small, ids = now[~wide], members[~wide]
        for gap in range(1, BUCKET):
            same = np.flatnonzero(small[gap:] == small[:-gap])
            if not len(same):
                break
            a.append(ids[same])
            b.append(ids[same + gap])
        a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (a, b))
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([pa.nulls(len(a), pa.int64()), pa.array(now[wide])]), pa.array(np.concatenate((a, members[wide]))),
             pa.array(np.concatenate((b, pivots[wide])))], ["signature", "a", "b"])
        sign, node = sign[stop:], node[stop:]


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _with_sketches(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) with size and sketch of both."""
    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"),
                                        F.col("sketch").alias(f"sketch_{side}")), side)
    return pairs.select("a", "b", "size_a", "sketch_a", "size_b", "sketch_b")


def _near_by_sketch(least: float):
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_numpy() + batch.column(4).to_numpy()
            apart = np.zeros(batch.num_rows)
            for k, (x, y) in enumerate(zip(batch.column(3).to_pylist(), batch.column(5).to_pylist())):
                x, y = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
                width = min(len(x), len(y))
                apart[k] = np.bitwise_count(_fold(x, width) ^ _fold(y, width)).sum()
            yield batch.filter(pa.array(apart <= _most_apart(sizes, 0, least))).select(["a", "b"])

    return near


def _near_in_tiles(least: float):
    def near(part: pd.DataFrame) -> pd.DataFrame:
        """Links that hold nodes of different groups together whose sketches may be close."""
        width = part["sketch"].map(len).min()
        bits = np.stack([np.unpackbits(_fold(np.frombuffer(x, np.uint8), width)) for x in part["sketch"]]).astype(np.float32)
        sums, sizes, group = bits.sum(axis=1), part["size"].to_numpy(), part["held"].to_numpy()
        root = np.arange(len(bits))
        for at in range(0, len(bits), 256):  # some rows at a time against all
            now = slice(at, at + 256)
            apart = sums[now, None] + sums - 2 * (bits[now] @ bits.T)
            i, j = np.nonzero((apart <= _most_apart(sizes[now, None], sizes, least)) & (group[now, None] != group))
            root = local_roots(len(bits), np.concatenate((i + at, np.arange(len(bits)))), np.concatenate((j, root)))
        node = part["node"].to_numpy()
        return pd.DataFrame({"a": node, "b": node[root]}).query("a != b")

    return near


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each pair of sets."""
    count = len(sets)
    out = np.zeros((count, count), dtype=np.float32)
    owner = np.repeat(np.arange(count), [len(s) for s in sets])
    grams = np.concatenate(sets)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    column = np.cumsum(np.concatenate(([False], grams[1:] != grams[:-1])))
    shared = np.bincount(column)[column] > 1
    column, owner = column[shared], owner[shared]
    if not len(column):
        return out
    column = np.cumsum(np.concatenate(([False], column[1:] != column[:-1])))
    for at in range(0, int(column[-1]) + 1, 2048):  # a bounded slice of the elements at a time
        part = slice(*np.searchsorted(column, [at, at + 2048]))
        has = np.zeros((count, 2048), dtype=np.float32)
        has[owner[part], column[part] - at] = 1
        out += has @ has.T
    return out


def _linked(least: float):
    def linked(part: pd.DataFrame) -> pd.DataFrame:
        """True links, as far as they are needed to hold each group of similar sets together."""
        found = []
        for _, group in part.groupby("component", sort=False):
            node, sets = group["node"].to_numpy(), [np.frombuffer(x, np.uint64) for x in group["grams"]]
            size = np.array([len(s) for s in sets])
            if len(sets) > 12:
                both = _common(sets)
            else:
                both = np.zeros((len(sets), len(sets)))
                for x in range(len(sets)):
                    for y in range(x):
                        both[x, y] = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
            i, j = np.nonzero(100 * both >= 100 * least * (size[:, None] + size - both) - 1e-6)
            root = local_roots(len(sets), i, j)
            found.append(pd.DataFrame({"a": node, "b": node[root]})[root != np.arange(len(sets))])
        return pd.concat(found)

    return linked


def _sets_of(docs: DataFrame, wanted: DataFrame, key: str, text: str, n: int) -> DataFrame:
    """The full n-gram sets of the wanted documents: (node, grams); documents are read in place."""
    held = docs.sparkSession.sparkContext.broadcast(build_filter(wanted.select(F.xxhash64("doc").alias("h")), "h"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = held.value
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(bits, batch.column(1).to_numpy().view(np.uint64))))
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([ngram_set(x, n).tobytes() for x in text_bytes(part.column(2))], pa.large_binary())],
                    ["doc", "grams"])

    kind = dict(docs.dtypes)[key]
    found = docs.select(key, F.xxhash64(key), text).mapInArrow(sets, f"doc {kind}, grams binary")
    return wanted.join(found, "doc").drop("doc")


def _pivot_links(docs: DataFrame, nodes: DataFrame, members: DataFrame, key: str, text: str, n: int, least: float) -> DataFrame:
    """True links between members of large buckets and the pivot that each shares most buckets with: (a, b)."""
    shared = members.filter("a != b").groupBy("a", "b").count()
    stars = shared.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    stars = _with_sketches(stars, nodes).mapInArrow(_near_by_sketch(least), "a long, b long").checkpoint()
    # A pivot may have any number of members: its set is repeated once for each lot of them.
    lots = stars.groupBy("b").agg(F.ceil(F.count("*") / TILE).cast("int").alias("lots"))
    placed = stars.join(lots, "b").select("a", "b", F.pmod(F.xxhash64("a"), "lots").cast("int").alias("lot"))
    names = nodes.select("node", "doc")
    sets = _sets_of(docs, placed.join(names.withColumnRenamed("node", "a"), "a"), key, text, n)
    pivots = _sets_of(docs, lots.join(names.withColumnRenamed("node", "b"), "b"), key, text, n)
    pivots = pivots.select("b", F.col("grams").alias("grams_b"), F.explode(F.sequence(F.lit(0), F.col("lots") - 1)).alias("lot"))
    pairs = sets.join(pivots, ["b", "lot"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            true = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                true.append(100 * both >= 100 * least * (len(x) + len(y) - both) - 1e-6)
            yield batch.select(["a", "b"]).filter(pa.array(true, pa.bool_()))

    return pairs.select("a", "b", "grams", "grams_b").mapInArrow(linked, "a long, b long")


def link_documents(docs: DataFrame, least: float = 0.8, n: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents with similar n-gram sets: (key, n_shingles, component_id).

    Two documents link when the Jaccard similarity of their sets of distinct
    n-word runs is at least ``least``.  A shorter text counts as one run; a
    null text, or one without words, is empty and links with nothing.
    ``component_id`` is the smallest key that links reach.  Equal sets are
    compared once, however many documents have them.  Keys must be unique and
    not null; a row with a null key forms a group of its own unless it has a
    copy.
    """
    checkpoint_root(docs.sparkSession)
    known = describe_sets(docs, key, text, n).checkpoint()
    filled = known.filter("size > 0")
    nodes = filled.groupBy("node").agg(F.min("doc").alias("doc"), F.first("size").alias("size"), F.first("sketch").alias("sketch"))
    nodes = nodes.checkpoint()
    buckets = (_signed(docs, text, n, least).repartition("signature").sortWithinPartitions("signature", "node")
               .mapInArrow(_bucket_pairs, "signature long, a long, b long").checkpoint())
    members = buckets.filter("signature is not null").distinct()
    stars = _pivot_links(docs, nodes, members, key, text, n, least).checkpoint()
    held = connected_components(stars).select(F.col("id").alias("node"), F.col("component").alias("held"))
    pairs = buckets.filter("signature is null").select("a", "b").distinct()
    for side in "ab":
        pairs = pairs.join(held.select(F.col("node").alias(side), F.col("held").alias(f"held_{side}")), side, "left")
    pairs = pairs.filter("coalesce(held_a, a) != coalesce(held_b, b)").select("a", "b")
    pairs = _with_sketches(pairs, nodes).mapInArrow(_near_by_sketch(least), "a long, b long")
    # The signatures of a node travel as one row; only buckets that hold several groups are left to compare.
    signed = (members.groupBy(F.col("a").alias("node")).agg(F.collect_list("signature").alias("signatures"))
              .join(held, "node", "left").withColumn("held", F.coalesce("held", "node")).checkpoint())
    signed = signed.select(F.explode("signatures").alias("signature"), "node", "held")
    mixed = (signed.groupBy("signature").agg(F.min("held").alias("low"), F.max("held").alias("high"), tile_count(SKETCH_TILE))
             .filter("low != high").drop("low", "high"))
    tiles = spread_tiles(signed.join(mixed, "signature").join(nodes.drop("doc"), "node"), "node")
    more = tiles.groupBy("signature", "i", "j").applyInPandas(_near_in_tiles(least), "a long, b long")
    near = connected_components(pairs.unionByName(more)).withColumnRenamed("id", "node").checkpoint()
    sets = _sets_of(docs, near.join(nodes.select("node", "doc"), "node"), key, text, n)
    # Small groups travel together; large ones meet in pairs of tiles.
    placed = tile_pairs(sets, ["component"], "node", TILE).withColumn("_lot", F.pmod(F.xxhash64("component"), F.lit(1 << 30)))
    lots = F.greatest(F.lit(1), F.lit(near.count() // TILE))
    placed = placed.withColumn("_lot", F.when(F.col("j") > 0, F.col("component")).otherwise(F.pmod("_lot", lots)))
    links = placed.groupBy("_lot", "i", "j").applyInPandas(_linked(least), "a long, b long")
    groups = connected_components(links.unionByName(stars)).withColumnRenamed("id", "node")
    joined = known.select("doc", "size", "node").join(groups, "node", "left")
    joined = joined.withColumn("group", F.when(F.col("size") > 0, F.coalesce("component", "node")))
    smallest = joined.filter("group is not null").groupBy("group").agg(F.min("doc").alias("first"))
    return joined.join(smallest, "group", "left").select(
        F.col("doc").alias(key), F.col("size").alias("n_shingles"), F.coalesce("first", "doc").alias("component_id"))
