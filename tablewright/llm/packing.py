"""Packing of tokenized documents into training sequences of a fixed length.

Each task packs its documents as they come. Full sequences are cut off a long
document first. What is left of it goes, in one piece, into an open sequence:
of all fill levels with room for it, and of a new sequence, the one that leaves
the smallest sum of squared counts of open sequences per level. That keeps the
levels evenly used, so that nearly every rest finds a partner that fills a
sequence exactly. An array holds the counts per level.

When a task has read all its rows, or holds ``MOST_OPEN`` open sequences, the
emptiest ones are cut up to fill the fullest. The last one is cut into lengths
that are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.byte_words import encoder
from tablewright.llm.token_counts import CHUNK_CHARS, OVERLAP_CHARS, read_tokenizer

LENGTH = 1024
END = np.zeros(1, "<u4").tobytes()  # the id that closes every document
MOST_OPEN = 4096
COLUMNS = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


class Packer:
    """Open sequences of one task. A piece is (document, its start there, its ids as bytes, tokens of the document)."""

    def __init__(self, length: int, first_sequence: int, most_open: int = MOST_OPEN) -> None:
        self.length, self.next_sequence, self.most_open = length, first_sequence, most_open
        self.counts = np.zeros(length + 1, np.int64)
        self.open: list[list[list[tuple]]] = [[] for _ in range(length + 1)]
        self.done: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        """Write the pieces down as one finished sequence."""
        offset = 0
        for doc, start, ids, total in pieces:
            self.done.append((doc, start, len(ids) // 4, crc32(ids), total, self.next_sequence, offset))
            offset += len(ids) // 4
        self.next_sequence += 1

    def level_for(self, size: int) -> int:
        """The fill level that a piece joins, 0 for a new sequence."""
        room = self.length - size
        change = 2 * (self.counts[size:] - self.counts[:room + 1]) + 2
        change[0] = 2 * self.counts[size] + 1
        change[room] = 1 - 2 * self.counts[room]
        change[1:][self.counts[1:room + 1] == 0] = np.iinfo(np.int64).max
        return room - int(np.argmin(change[::-1]))  # of equal changes, the fullest level

    def add(self, doc: object, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while total - start >= self.length:
            self.close([(doc, start, ids[4 * start:4 * (start + self.length)], total)])
            start += self.length
        if start == total:
            return
        size = total - start
        level = self.level_for(size)
        pieces = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        pieces.append((doc, start, ids[4 * start:], total))
        if level + size == self.length:
            self.close(pieces)
        else:
            self.open[level + size].append(pieces)
            self.counts[level + size] += 1
            if self.counts.sum() > self.most_open:
                self.finish()

    def finish(self) -> None:
        """Close all open sequences, the emptiest ones cut up to fill the others."""
        waiting = [s for level in self.open for s in level]
        spare: list[tuple] = []  # pieces of sequences that are cut up
        while waiting:
            pieces = waiting.pop()
            room = self.length - sum(len(p[2]) // 4 for p in pieces)
            while room and (spare or waiting):
                if not spare:
                    spare = waiting.pop(0)
                room -= self._move(spare, pieces, room)
            if room:
                spare = pieces
            else:
                self.close(pieces)
        left = sum(len(p[2]) // 4 for p in spare)
        while left:
            size = 1 << (left.bit_length() - 1)
            pieces, room = [], size
            while room:
                room -= self._move(spare, pieces, room)
            self.close(pieces)
            left -= size
        self.counts[:] = 0
        self.open = [[] for _ in self.open]

    @staticmethod
    def _move(source: list[tuple], target: list[tuple], room: int) -> int:
        """Move the last piece of ``source``, or as much of its start as fits; returns the tokens moved."""
        doc, start, ids, total = source.pop()
        target.append((doc, start, ids[:4 * room], total))
        if len(ids) > 4 * room:
            source.append((doc, start + room, ids[4 * room:], total))
        return min(len(ids) // 4, room)


def pack(docs: DataFrame, tokenizer_json: str, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text"
         ) -> DataFrame:
    """One row per piece of a document: ``id_col``, start, length, ids_crc32, doc_tokens, sequence_id and offset.

    A document is its token ids followed by one id 0, so NULL and empty texts
    have one token. ``start`` counts the document's ids before the piece and
    ``offset`` those before it in its sequence. ids_crc32 is taken over the ids
    as unsigned little-endian 32-bit integers. Rows that repeat an id are packed
    one by one; other columns are ignored; an empty table has no pieces.
    Sequence ids are unique, not consecutive.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_json)
        packer = Packer(length, TaskContext.get().partitionId() << 40)

        def ids(text: str | None) -> bytes:
            if text and len(text) > CHUNK_CHARS:
                return b"".join(part.tobytes() for part in words.spliced(text, CHUNK_CHARS, OVERLAP_CHARS)) + END
            return words.ids(text or "") + END

        def finished() -> pa.RecordBatch:
            columns = list(zip(*packer.done)) or [()] * 7
            packer.done = []
            return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                              names=[id_col, *COLUMNS])

        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc, ids(text.as_py()))
            yield finished()
        if kind is not None:
            packer.finish()
            yield finished()

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, " + ", ".join(f"{c} bigint" for c in COLUMNS))


def packed_documents_query(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as pieces of training sequences of 1,024 tokens."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_tokenizer(tokenizer_dir))
