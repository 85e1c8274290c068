"""Chat turns as training tokens, assembled from separately encoded segments.

A turn reads ``<|im_start|>role``, a line end, the text and ``<|im_end|>``.
Both marks are reserved ids that no text can produce.  Marks that a text
spells out are escaped as well, so that the written form is safe too, and
reading the tokens back restores every text exactly.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Longer texts are encoded in parts of this many characters.
_PART = 1 << 16


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tuple[tiktoken.Encoding, int, int]:
    """A byte-level tokenizer from a file of ranks, and the ids of both marks, just above its own."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    top = max(ranks.values()) + 1
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}), top, top + 1


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def escape(text: str) -> str:
    """Break up every ``<|`` with a backslash; one that has backslashes gets one more."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _header(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"


def _role(header: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(header))


def encode_turn(role: str, text: str, learned: bool, ranks: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of one turn, and 1 for each token that counts in the loss: the text and its end mark."""
    tokenizer, start, end = load_tokenizer(ranks)
    text = escape(text)
    body = [x for at in range(0, len(text), _PART) for x in tokenizer.encode_ordinary(text[at: at + _PART])]
    segments = [[start], tokenizer.encode_ordinary(_header(role)), body, [end], tokenizer.encode_ordinary("\n")]
    at = np.cumsum([0, *map(len, segments)])
    edges = np.zeros(at[-1] + 1, dtype=np.int8)
    if learned:
        edges[at[2]] += 1
        edges[at[4]] -= 1
    return np.concatenate([np.array(s, dtype=np.int32) for s in segments]), np.cumsum(edges[:-1], dtype=np.int8)


def format_turns(turns: DataFrame, ranks: str | None = None, learned: tuple[str, ...] = ("assistant",),
                 conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Tokens of each turn: (conversation, turn, role, input_ids, loss_mask).

    A conversation's training example is its turns joined in order, so a very
    long one never has to fit in one row.  A null role or text counts as
    empty.  Repeated turns stay, each as a turn of its own.
    """
    path = ranks or default_ranks()
    empty = F.lit("")
    chosen = turns.select(conversation, turn, F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):  # keeps the tokens of few turns in memory
                part = batch.slice(at, 512)
                made = [encode_turn(r, t, r in learned, path)
                        for r, t in zip(part.column(2).to_pylist(), part.column(3).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array([x for x, _ in made], pa.list_(pa.int32())),
                     pa.array([x for _, x in made], pa.list_(pa.int8()))],
                    [conversation, turn, "role", "input_ids", "loss_mask"])

    kinds = dict(chosen.dtypes)
    return chosen.mapInArrow(encoded, f"`{conversation}` {kinds[conversation]}, `{turn}` {kinds[turn]}, role string, "
                                      "input_ids array<int>, loss_mask array<tinyint>")


class _Reader:
    """Reads turns back from tokens and sums up one conversation."""

    def __init__(self, ranks: str):
        self.tokenizer, self.start, self.end = load_tokenizer(ranks)
        self.turns = self.loss = self.written = 0
        self.all, self.learned = hashlib.sha256(), hashlib.sha256()

    def add(self, ids: np.ndarray, mask: np.ndarray) -> None:
        def decoded(part: np.ndarray) -> str:
            return self.tokenizer.decode_bytes(part.tolist()).decode()

        opened, closed = np.flatnonzero(ids == self.start), np.flatnonzero(ids == self.end)
        marked = len(opened) * len(START) + len(closed) * len(END)
        plain = (ids != self.start) & (ids != self.end)
        self.written += marked + len(decoded(ids[plain]))
        for a, b in zip(opened, closed):
            header, _, body = decoded(ids[a + 1: b]).partition("\n")
            self.all.update(f"{_role(header)}\n{unescape(body)}\n".encode())
            self.turns += 1
        text = unescape(decoded(ids[plain & (mask == 1)]))
        self.loss += len(text)
        self.learned.update(text.encode())

    def row(self) -> tuple:
        return self.turns, self.all.hexdigest(), self.loss, self.learned.hexdigest(), self.written


def read_back(formatted: DataFrame, ranks: str | None = None, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """What the tokens say, one row per conversation, to prove that nothing was lost.

    Returns the number of turns, a digest of all roles and texts, the length
    and digest of the text that counts in the loss, and the length of the
    written form.  Conversations are streamed in order of their turns, so a
    long one needs no more memory than a short one.  Null ids form one
    conversation.
    """
    path = ranks or default_ranks()
    ordered = (formatted.select(conversation, turn, "role", "input_ids", "loss_mask").repartition(conversation)
               .sortWithinPartitions(conversation, turn, "role", "input_ids").select(conversation, "input_ids", "loss_mask"))
    kind = dict(formatted.dtypes)[conversation]
    names = [conversation, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, now, rows = None, None, []

        def batch_of(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
            kinds = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        id_type = None
        for batch in batches:
            id_type = batch.schema.field(0).type
            ids, masks = batch.column(1), batch.column(2)
            flat, flags = ids.flatten().to_numpy(), masks.flatten().to_numpy()
            edges = np.concatenate(([0], np.cumsum(ids.value_lengths().to_numpy())))
            for k, name in enumerate(batch.column(0).to_pylist()):
                if reader is None or name != now:
                    if reader is not None:
                        rows.append((now, *reader.row()))
                    reader, now = _Reader(path), name
                reader.add(flat[edges[k]: edges[k + 1]], flags[edges[k]: edges[k + 1]])
            if rows:
                yield batch_of(rows, id_type)
                rows = []
        if reader is not None:
            yield batch_of([(now, *reader.row())], id_type)

    return ordered.mapInArrow(summed, f"`{conversation}` {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
