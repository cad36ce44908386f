"""Exact token counts of whole documents, long ones encoded in overlapping chunks.

A subword tokenizer splits a text into words from left to right and encodes
each word alone, so the tokens after a word boundary do not depend on what
stands before it. A long document is therefore encoded chunk by chunk with
character offsets: where both the end of one chunk and the start of the next
put a word boundary at the same character, both encodings are those of the
whole text, and the counts are spliced there. If the overlap holds no such
boundary (one endless word, a long run of spaces), it is widened until it does.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.byte_words import WordEncoder, encoder

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256


def count(words: WordEncoder, text: str | None, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of one text; one of more than ``chunk`` characters is encoded in chunks."""
    if not text:
        return 0
    if len(text) > chunk:
        return sum(len(ids) for ids in words.spliced(text, chunk, overlap))
    return len(words.ids(text)) // 4


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text", chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """``id_col``, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) for every row of ``docs``.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file. NULL
    and empty texts have no tokens; special strings inside a text are treated
    as the tokenizer does by default. Repeated rows each give a row, other
    columns are ignored, and an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_json)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            counts = np.array([count(words, t, chunk, overlap) for t in texts], np.int64)
            sizes = pa.array([len(t.encode()) if t else 0 for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(counts), pa.array(counts > limit)],
                                             names=[id_col, "n_bytes", "n_tokens", "over_limit"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {id_type}, n_bytes bigint, n_tokens bigint, over_limit boolean")


def read_tokenizer(tokenizer_dir: str | None = None) -> str:
    """Content of the 50,257-entry byte-level vocabulary file in a folder, ``TOKENIZER_DIR`` by default."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def document_tokens_query(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_tokenizer(tokenizer_dir))
