"""Packing of documents into training sequences."""

from __future__ import annotations

import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest

from tablewright.llm import packing, token_counts


def check_pieces(pieces, documents: dict, length: int) -> int:
    """Every id lies in one piece and sequences have no gaps; returns the ids of padding."""
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for doc, start, size, check, total, sequence, offset in pieces:
        ids = documents[doc]
        assert total == len(ids) // 4 and size > 0
        assert crc32(ids[4 * start:4 * (start + size)]) == check
        by_document[doc].append((start, size))
        by_sequence[sequence].append((offset, size))
    assert set(by_document) == set(documents)
    for doc, parts in by_document.items():
        assert sum(size for _, size in parts) == len(documents[doc]) // 4
    padding = 0
    for parts in list(by_document.values()) + list(by_sequence.values()):
        place = 0
        for start, size in sorted(parts):
            assert start == place
            place += size
    for parts in by_sequence.values():
        used = sum(size for _, size in parts)
        assert used <= length
        padding += 0 if used & (used - 1) == 0 else length - used
    return padding


@pytest.mark.parametrize("most_open", [3, 4096])
def test_every_id_is_packed_once_without_padding(most_open):
    pick = random.Random(1)
    packer = packing.Packer(64, 7, most_open)
    documents = {i: np.arange(pick.choice([1, 5, 63, 64, 65, pick.randint(1, 300)]), dtype="<u4").tobytes()
                 for i in range(500)}
    for doc, ids in documents.items():
        packer.add(doc, ids)
    packer.finish()
    assert check_pieces(packer.done, documents, 64) == 0


def test_a_piece_joins_the_level_that_keeps_counts_even():
    pick = random.Random(2)
    packer = packing.Packer(10, 0)
    for _ in range(300):
        packer.counts = np.array([0, *(pick.choice([0, 1, 2, 9]) for _ in range(9)), 0])
        size = pick.randint(1, 9)

        def squares(level: int) -> int:
            after = packer.counts.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 10
            return int((after ** 2).sum())

        allowed = [h for h in range(11 - size) if h == 0 or packer.counts[h]]
        assert packer.level_for(size) == max(allowed, key=lambda h: (-squares(h), h))


def test_documents_with_odd_texts_are_packed_whole(spark, monkeypatch):
    pytest.importorskip("tokenizers")
    monkeypatch.setattr(packing, "CHUNK_CHARS", 500)
    content = token_counts.read_tokenizer()
    words = packing.encoder(content)
    texts = [None, "", "a", "word " * 3000, "字" * 700, " ".join(map(str, range(900))), "same", "same", "<|endoftext|> x"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, length string"), content)
    documents = {i: np.array(words.tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
                 for i, t in enumerate(texts)}
    assert check_pieces([tuple(r) for r in got.collect()], documents, 1024) == 0
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), content).count() == 0
