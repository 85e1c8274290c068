"""Toxic text found by how well two zstandard dictionaries compress it.

Two dictionaries share the same ordinary text.  One of them also holds the
strings that labelled toxic rows use and ordinary rows do not.  A window of
text that the second dictionary compresses to clearly fewer bytes contains
such strings.  A logistic curve, fitted on labelled rows that took no part in
building the dictionaries, turns the gains of a text's windows into a score.

Each letter enters the compressor as a four-byte code of itself and the two
letters before it, so that the shortest match that zstandard knows is already
specific and lengths resolve single letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.llm.words import mix, text_bytes

GRAM = 5
WINDOW, OVERLAP = 96, 12
ORDINARY_BYTES = 12_000
LEVEL = 3
#: Letters that are compressed in one call.
_BLOCK = WINDOW * 8192
_SPACE = 32


def _letters() -> np.ndarray:
    """Lower-case letters and bytes of longer characters; all else is a space."""
    table = np.full(256, _SPACE, dtype=np.uint8)
    table[97:123] = table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


_LETTERS = _letters()


def _widen(text: np.ndarray) -> np.ndarray:
    """The four-byte code of each letter together with the two before it."""
    padded = np.concatenate((np.full(2, _SPACE, np.uint8), text)).astype(np.uint32)
    codes = (padded[:-2] << 16) | (padded[1:-1] << 8) | padded[2:]
    codes = (codes ^ (codes >> 13)) * np.uint32(0x9E3779B1)
    return (codes ^ (codes >> 15)) * np.uint32(0x85EBCA77)


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries for both kinds of text and the weights of the score."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...] = ()

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in (self.ordinary, self.toxic):
            held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False,
                                                write_checksum=False, write_dict_id=False))
        return out


def _gains(text: np.ndarray, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Bytes that the toxic dictionary saves on each window of one text."""
    found = []
    for at in range(0, len(text), _BLOCK):
        wide = _widen(_LETTERS[text[at: at + _BLOCK + OVERLAP]])
        start = np.arange(0, min(len(wide), _BLOCK), WINDOW)
        parts = np.stack([start, np.minimum(WINDOW + OVERLAP, len(wide) - start)], 1).astype(np.uint64) * np.uint64(4)
        windows = zstandard.BufferWithSegments(wide.tobytes(), parts.tobytes())
        sizes = [np.fromiter(map(len, c.multi_compress_to_buffer(windows, threads=1)), np.int64, len(parts))
                 for c in compressors]
        found.append(sizes[0] - sizes[1])
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _features(gains: np.ndarray) -> tuple[float, float, float, float]:
    """The two largest gains, the share of windows with a clear one, and the number of windows.

    The number counts because the largest of many chance gains is larger.
    """
    if not len(gains):
        return 0.0, 0.0, 0.0, 0.0
    top = np.sort(gains)[-2:]
    return max(0, top[-1]) / 10, (max(0, top[0]) if len(top) > 1 else 0) / 10, float((gains >= 12).mean()), float(np.log1p(len(gains)) / 5)


def _grams(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and positions of the letter runs of one word, maybe with the space before it."""
    if len(text) < GRAM:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    code = np.zeros(len(text) - GRAM + 1, dtype=np.uint64)
    inner = np.zeros(len(code), dtype=bool)
    for k in range(GRAM):
        part = text[k: k + len(code)]
        code = (code << np.uint64(8)) | part
        if k:
            inner |= part == _SPACE
    at = np.flatnonzero(~inner)
    return code[at], at


def _spread(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each letter run with the number of distinct contexts it follows, so that copies count once."""
    pairs = []
    for text in texts:
        code, at = _grams(text)
        before = np.concatenate((np.zeros(8, np.uint8), text))
        context = np.zeros(len(at), dtype=np.uint64)
        for k in range(8):
            context = (context << np.uint64(8)) | before[at + k]
        pairs.append(np.stack([code, mix(context)], 1))
    if not pairs:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    both = np.concatenate(pairs)
    both = both[np.lexsort((both[:, 1], both[:, 0]))]
    both = both[np.concatenate(([True], (np.diff(both, axis=0) != 0).any(axis=1)))] if len(both) else both
    return np.unique(both[:, 0], return_counts=True)


def _toxic_strings(toxic: list[np.ndarray], ordinary: list[np.ndarray], ratio: float, support: float) -> list[bytes]:
    """Strings that are frequent in toxic rows and rare in ordinary ones, the most frequent last."""
    codes, counts = _spread(toxic)
    usual, usual_counts = _spread(ordinary)
    at = np.searchsorted(usual, codes)
    there = np.minimum(at, max(0, len(usual) - 1))
    known = np.where(usual[there] == codes, usual_counts[there], 0) if len(usual) else np.zeros(len(codes))
    rate, usual_rate = counts / max(1, len(toxic)), (known + 2) / max(1, len(ordinary))
    chosen = (counts >= max(3, support * len(toxic))) & (rate > ratio * usual_rate)
    codes, counts = codes[chosen], counts[chosen]
    found: dict[bytes, int] = {}
    for text in toxic if len(codes) else []:
        code, at = _grams(text)
        k = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
        hit = codes[k] == code
        at, weight = at[hit], counts[k[hit]]
        word = np.cumsum(text == _SPACE)[at + 1]
        for run in np.split(np.arange(len(at)), np.flatnonzero(word[1:] != word[:-1]) + 1):
            if len(run):  # of each word the part that is about as frequent as its most frequent letters
                most = run[np.argmax(weight[run])]
                first = last = most
                while first > run[0] and at[first - 1] == at[first] - 1 and 2 * weight[first - 1] >= weight[most]:
                    first -= 1
                while last < run[-1] and at[last + 1] == at[last] + 1 and 2 * weight[last + 1] >= weight[most]:
                    last += 1
                piece = text[at[first]: at[last] + GRAM].tobytes()
                found[piece] = found.get(piece, 0) + 1
    found = {x: n for x, n in found.items() if not any(x != y and x in y for y in found)}
    return [x for x, n in sorted(found.items(), key=lambda x: (x[1], x[0])) if n >= max(2, support * len(toxic) / 2)]


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w = w - np.linalg.solve(bend, slope)
    return w


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", rows_per_class: int = 4000,
                 longest: int = 16_000, ratio: float = 8.0, support: float = 0.01) -> ToxicityModel:
    """Build the dictionaries and calibrate the score on a bounded sample.

    The sample holds at most ``rows_per_class`` rows of each label, chosen by
    a hash of the row, and the first ``longest`` characters of each.  Only
    this fit is bounded; scoring reads whole texts.  Rows with a null or empty
    text or a label other than 0 and 1 are left out.  Without rows of both
    labels every score is 0.
    """
    rows = labelled.filter(F.length(text) > 0)
    there = {r["label"]: r["n"] for r in rows.groupBy(F.col(label).alias("label")).agg(F.count("*").alias("n")).collect()}
    spread = F.pmod(F.xxhash64(*labelled.columns), F.lit(1_000_000))
    groups = []
    for k in (0, 1):
        share = 0.9 * rows_per_class / max(1, there.get(k, 0))
        part = (rows.filter((F.col(label) == k) & (spread < int(share * 1_000_000)))
                .select(F.substring(text, 1, longest).alias("text")).limit(rows_per_class).collect())
        groups.append([_LETTERS[np.frombuffer(f" {x} ".encode(), np.uint8)] for x in sorted(r["text"] for r in part)])
    if not all(groups):
        return ToxicityModel(b"", b"")
    ordinary, toxic = groups
    pieces = _toxic_strings(toxic[::2], ordinary[::2], ratio, support)
    shared = np.concatenate([t[:100] for t in ordinary[::2]])[:ORDINARY_BYTES]
    base = _widen(shared).tobytes()
    held = [_widen(np.frombuffer(b"e" * (p[:1] == b" ") + p, np.uint8))[2:].tobytes() for p in pieces]
    extra = b"".join(held)
    blank = mix(np.arange(1, len(extra) // 8 + 2, dtype=np.uint64)).tobytes()[: len(extra)]  # matches nothing
    model = ToxicityModel(base + extra, base + blank)
    both = model.compressors()
    # The other half of the sample calibrates, short rows as well as long ones.
    x = np.array([_features(_gains(t, both)) for part in (ordinary[1::2], toxic[1::2]) for t in part])
    y = np.repeat([0.0, 1.0], [len(ordinary[1::2]), len(toxic[1::2])])
    if not 0 < y.sum() < len(y):
        return ToxicityModel(b"", b"")
    return ToxicityModel(model.toxic, model.ordinary, tuple(_fit(x, y)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add a toxicity score from 0 to 1 to every row; whole texts are read.

    A null text counts as empty and gets the score of a text without any
    toxic window.  All columns stay; one named ``into`` is replaced.
    """
    kept = docs.drop(into)
    at = kept.columns.index(text)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = model.compressors() if model.weights else []
        for batch in batches:
            out = np.zeros(batch.num_rows)
            if both:
                x = np.array([_features(_gains(t, both)) for t in text_bytes(batch.column(at))]).reshape(-1, 4)
                out = 1 / (1 + np.exp(-np.clip(model.weights[0] + x @ np.array(model.weights[1:]), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out)], [*batch.schema.names, into])

    return kept.mapInArrow(scored, schema_with(kept, into, "double"))


def schema_with(df: DataFrame, name: str, kind: str):
    """The columns of df and one more."""
    from pyspark.sql.types import StructType

    return StructType([*df.schema.fields]).add(name, kind)
