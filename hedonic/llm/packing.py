"""Tokenize texts and pack them into training sequences by harmonic classes.

What is left of a text after whole sequences stays in one piece.  Class ``k`` holds the pieces of more than
``capacity / (k + 1)`` and at most ``capacity / k`` ids, and each of its sequences takes exactly ``k`` of them, so every
task fills sequences on its own, whatever the others do.  The gap that remains in such a sequence is filled with shorter
texts or with parts of texts that are cut anyway.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEPARATOR = 0
#: Token ids that a task holds at most before it passes rows on (a single text may hold more).
HELD_IDS = 1 << 21

PIECES = "doc_id long, start long, tokens binary, doc_tokens long, sequence_id long, offset long"


@cache
def byte_tokenizer(folder: str) -> tiktoken.Encoding:
    """Byte-level encoder of the rank file in ``folder``; its end-of-text marker follows the last rank."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


class Sequences:
    """The unfinished sequences of one task."""

    def __init__(self, first_id: int, capacity: int):
        self.next_id, self.capacity = first_id, capacity
        #: Ids that a gap must have to be filled; smaller ones are left as padding, since shreds of text teach nothing.
        self.least = max(1, capacity // 64)
        self.classes: dict[int, list[tuple]] = {}
        #: Sequences with a gap, by its size: (ids missing, number, pieces).
        self.gaps: list[tuple[int, int, list[tuple]]] = []
        self.missing = 0
        self.done: list[tuple] = []

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        """Put all ids of a text into sequences; ``done`` gets the pieces of those that are finished."""
        start, total = 0, len(ids)

        def take(length: int) -> tuple:
            nonlocal start
            start += length
            return doc, start - length, ids[start - length:start].tobytes(), total

        while self.gaps and total - start > self.capacity:
            self._fill(len(self.gaps) - 1, take(self.gaps[-1][0]))
        while total - start >= self.capacity:
            self._close([take(self.capacity)])
        while (rest := total - start) and self.missing > 4 * self.capacity:
            place = min(bisect_left(self.gaps, (rest,)), len(self.gaps) - 1)
            self._fill(place, take(min(rest, self.gaps[place][0])))
        if rest:
            self._classify(take(rest), rest)

    def _classify(self, piece: tuple, length: int) -> None:
        count = self.capacity // length
        pieces = self.classes.setdefault(count, [])
        pieces.append(piece)
        if len(pieces) == count:
            self._keep(self.classes.pop(count))

    def _fill(self, place: int, piece: tuple) -> None:
        gap, _, pieces = self.gaps.pop(place)
        self.missing -= gap
        self._keep([*pieces, piece])

    def _keep(self, pieces: list[tuple]) -> None:
        gap = self.capacity - sum(map(_length, pieces))
        if gap < self.least:
            self._close(pieces)
        else:
            self.next_id += 1
            insort(self.gaps, (gap, self.next_id, pieces))
            self.missing += gap

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.done.append((*piece, self.next_id, offset))
            offset += _length(piece)
        self.next_id += 1

    def finish(self) -> None:
        """Close what is left: whole pieces, longest first, go where they fit; the last ones are cut to leave no gap."""
        left = [piece for pieces in self.classes.values() for piece in pieces]
        rows = sorted([*left, *(p for _, _, pieces in self.gaps for p in pieces)], key=_length, reverse=True)
        self.classes, self.gaps, self.missing = {}, [], 0
        for piece in rows:
            place = bisect_left(self.gaps, (_length(piece),))
            self._fill(place, piece) if place < len(self.gaps) else self._keep([piece])
        gaps, self.gaps = self.gaps, []
        pieces = [piece for _, _, held in gaps for piece in held]
        room = _cuts(sum(map(_length, pieces)), self.capacity)
        held, free = [], next(room, 0)
        for doc, start, data, total in pieces:
            while data:
                part, data = data[:4 * free], data[4 * free:]
                held.append((doc, start, part, total))
                start += len(part) // 4
                free -= len(part) // 4
                if not free:
                    self._close(held)
                    held, free = [], next(room, 0)


def _length(piece: tuple) -> int:
    return len(piece[2]) // 4


def _cuts(total: int, capacity: int):
    """Sizes of the last sequences: full ones, then the powers of two that add up to the rest and need no padding."""
    while total:
        size = min(capacity, 1 << total.bit_length() - 1)
        yield size
        total -= size


def pack(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024) -> DataFrame:
    """Pack all tokens of all texts into sequences of ``capacity`` (a power of two) token ids.

    Each text's ids are followed by one SEPARATOR.  Returns one row per piece: doc_id, start (ids of its text before
    it), length, tokens (its ids as little-endian unsigned 32-bit integers), doc_tokens (with the separator),
    sequence_id, and offset in that sequence.  A sequence may lack up to ``capacity / 64`` ids, to be padded.  At the end
    of each task, a few shorter sequences of a power of two ids remain.

    Null and empty texts have only the separator; repeated rows are packed as often as they occur; a null id is kept.
    Other columns are not read.  An empty table gives no rows.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")

    def run(batches):
        encoder = byte_tokenizer(tokenizer_dir)
        sequences = Sequences(TaskContext.get().partitionId() << 36, capacity)
        held = 0
        for batch in batches:
            for doc, text in zip(batch["id"].astype(object).where(batch["id"].notna(), None), batch["text"]):
                ids = np.array([*encoder.encode(text or "", allowed_special="all"), SEPARATOR], "<u4")
                sequences.add(doc, ids)
                held += len(ids)
                if held > HELD_IDS:
                    yield _frame(sequences.done)
                    sequences.done, held = [], 0
        sequences.finish()
        yield _frame(sequences.done)

    pieces = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(run, PIECES)
    return pieces.select("doc_id", "start", (F.length("tokens") / 4).cast("long").alias("length"), "tokens", "doc_tokens",
                         "sequence_id", "offset")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["doc_id", "start", "tokens", "doc_tokens", "sequence_id", "offset"])
    return frame.astype({"doc_id": "Int64"})
