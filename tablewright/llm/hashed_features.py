"""Hashed word and character n-gram features, and the optimiser the small linear models share.

A text is described by the relative frequency of its hashed words and of its
hashed three-character runs (case kept). A linear model over them scores a text
by averaging one weight per n-gram, so scoring needs no matrix.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm import text_arrays as ta
from tablewright.operators.joins import small_side

BUCKETS = 2048
WIDTH = 2 * BUCKETS
BLOCK_ROWS = 2_000
MOST_BROADCAST_LABELS = 1_000_000
WEIGHT_UNIT = 1 << 24


def features(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature index, owning text and weight of every n-gram; a text's word weights sum to one, and so do its runs'."""
    starts, ends = ta.words(texts)
    bounds = ta.per_text(texts, starts)
    word = (ta.hash_spans(texts, starts, ends) % np.uint64(BUCKETS)).astype(np.int64)
    chars, char_bounds = ta.characters(texts)
    gram, first = ta.ngrams(chars.astype(np.uint64), char_bounds, 3)
    gram = (gram % np.uint64(BUCKETS)).astype(np.int64) + BUCKETS
    word_owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    gram_owner = np.searchsorted(char_bounds, first, "right") - 1
    weights = [1 / np.maximum(np.bincount(o, minlength=len(texts)), 1)[o] for o in (word_owner, gram_owner)]
    return np.concatenate((word, gram)), np.concatenate((word_owner, gram_owner)), np.concatenate(weights)


def matrix(texts: ta.Texts) -> np.ndarray:
    """Feature frequencies, one row per text (for the documents of a training block)."""
    out = [np.zeros((0, WIDTH), np.float32)]
    for _, _, part in ta.slices(texts):
        index, owner, weight = features(part)
        for lo in range(0, len(part), 256):
            mine = (owner >= lo) & (owner < lo + 256)
            rows = min(256, len(part) - lo)
            out.append(np.bincount((owner[mine] - lo) * WIDTH + index[mine], weight[mine], rows * WIDTH)
                       .reshape(rows, WIDTH).astype(np.float32))
    return np.concatenate(out)


def linear_scores(texts: ta.Texts, weights: np.ndarray) -> np.ndarray:
    """Sum of each text's feature frequencies times ``weights``."""
    out = [np.zeros(0)]
    for _, _, part in ta.slices(texts):
        index, owner, weight = features(part)
        out.append(np.bincount(owner, weights[index] * weight, len(part)))
    return np.concatenate(out)


def known_labels(labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> DataFrame:
    """``_id`` and ``_label`` of everything labelled 0 or 1; an id with both labels has label 1."""
    return (labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("_id"))
            .agg(F.max(label_col).cast("int").alias("_label")))


def labelled_texts(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``_id``, ``_text`` and ``_label`` of every document in ``known``; texts that are NULL are left out."""
    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).where("_text is not null")
            .join(small_side(known, MOST_BROADCAST_LABELS), "_id"))


def fit_in_blocks(rows: DataFrame, describe: Callable[[ta.Texts], np.ndarray],
                  fit: Callable[[np.ndarray, np.ndarray], np.ndarray | None], block_rows: int = BLOCK_ROWS
                  ) -> np.ndarray | None:
    """Mean of the weights found by ``fit(features, labels)`` on blocks that together hold all ``rows``.

    ``rows`` are those of :func:`labelled_texts`. Blocks have about ``block_rows``
    documents, so memory does not grow with their number. Documents of a rare
    label join several blocks, for every block to have both labels. A repeated
    id counts once. None if no block can be fitted.
    """
    counts = {r["_label"]: r["n"] for r in rows.groupBy("_label").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        return None
    blocks = math.ceil(sum(counts.values()) / block_rows)
    copies = {label: min(blocks, math.ceil(blocks * block_rows / 10 / n)) for label, n in counts.items()}
    turn = F.explode(F.when(F.col("_label") == 1, F.sequence(F.lit(0), F.lit(copies[1] - 1)))
                     .otherwise(F.sequence(F.lit(0), F.lit(copies[0] - 1))))
    placed = (rows.select("_id", "_text", "_label", turn.alias("_turn"))
              .withColumn("_block", (F.pmod(F.xxhash64("_id"), F.lit(blocks)) + F.col("_turn")) % blocks))

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by([("_id", "ascending"), ("_text", "ascending")])
        ids = block["_id"].to_pandas()
        block = block.filter(pa.array(~ids.duplicated().to_numpy()))
        x = describe(ta.from_arrow(block["_text"].combine_chunks())).astype(np.float32, copy=False)
        weights = fit(x, block["_label"].to_numpy().astype(float))
        found = [] if weights is None else [np.rint(weights * WEIGHT_UNIT).astype(np.int64)]
        return pa.table({"weights": pa.array(found, pa.list_(pa.int64()))})

    # Whole numbers add up to the same sum in any order.
    found = (placed.repartition(blocks, "_block").groupBy("_block").applyInArrow(run, "weights array<bigint>")
             .select(F.posexplode("weights").alias("place", "weight"))
             .groupBy("place").agg(F.sum("weight").alias("total"), F.count("*").alias("n")).toPandas())
    if found.empty:
        return None
    found = found.sort_values("place")
    return found["total"].to_numpy(float) / found["n"].to_numpy() / WEIGHT_UNIT


def minimise(gradient: Callable[[np.ndarray], np.ndarray], size: int, steps: int = 300, rate: float = 0.05
             ) -> np.ndarray:
    """Weights after ``steps`` full-batch gradient steps with per-weight step sizes (Adam), from zero."""
    w, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w)
        mean = 0.9 * mean + 0.1 * g
        square = 0.99 * square + 0.01 * g * g
        w -= rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    return w


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
