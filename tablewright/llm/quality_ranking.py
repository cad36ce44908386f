"""Document quality by pairwise preference: a Bradley-Terry model over text features.

Every pair of a good and a bad labelled document is a preference. The chance
that one document beats another is the logistic function of the difference of
their scores, and a score is linear in the document's features, so the model is
fitted by logistic loss on feature differences. All labelled documents take
part: they are fitted in blocks side by side, over all pairs of a block, and the
blocks' weights are averaged. Scores are shifted so that the cut between good
and bad, the score quantile at the share of bad documents among the labelled
ones, falls on ``CUT``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import hashed_features as hf
from tablewright.llm import text_arrays as ta
from tablewright.llm.quality_rules import measure

CUT = 0.3
SHAPE = 9
STEPS = 1_000  # per unit of the raw score, when scores are counted


def shape(texts: ta.Texts) -> np.ndarray:
    """Measures of form between 0 and 1: length, symbols, capitals, digits, word length and kinds of repetition."""
    found = measure(texts)
    starts, ends = ta.words(texts)
    bounds = ta.per_text(texts, starts)
    word = ta.hash_spans(texts, starts, ends)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    again = (word[1:] == word[:-1]) & (owner[1:] == owner[:-1])
    doubled = np.bincount(owner[1:][again], minlength=len(texts))
    kinds = np.unique(ta.mix(word ^ ta.mix(owner.astype(np.uint64) + np.uint64(1))), return_index=True)[1]
    distinct = np.bincount(owner[kinds], minlength=len(texts))
    words = np.maximum(found["n_words"], 1)
    chars = np.maximum(found["word_chars"], 1)

    def share(low: int, high: int) -> np.ndarray:
        inside = (texts.data >= low) & (texts.data <= high)
        return np.diff(np.concatenate(([0], np.cumsum(inside)))[texts.offsets]) / chars

    return np.column_stack([
        np.minimum(np.log1p(found["n_words"]) / 10, 1), np.minimum(found["n_symbols"] / words, 1), share(65, 90),
        share(48, 57), np.minimum(chars / words / 20, 1), found["n_repeat_words"] / words,
        np.minimum(found["n_dup_lines"] / words, 1), doubled / words, distinct / words])


def describe(texts: ta.Texts) -> np.ndarray:
    """All features of a text: hashed n-gram frequencies, then its measures of form."""
    return np.hstack([hf.matrix(texts), shape(texts)])


@dataclass
class RankingModel:
    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def raw(self, texts: ta.Texts) -> np.ndarray:
        return hf.linear_scores(texts, self.weights[:hf.WIDTH]) + shape(texts) @ self.weights[hf.WIDTH:]

    def score(self, texts: ta.Texts) -> np.ndarray:
        return hf.sigmoid(self.slope * self.raw(texts) + self.offset)


def fit_pairs(x: np.ndarray, y: np.ndarray) -> np.ndarray | None:
    """Weights under which good documents beat bad ones, over all pairs of a good and a bad row of ``x``."""
    better, worse = np.flatnonzero(y == 1), np.flatnonzero(y == 0)
    if not len(better) or not len(worse):
        return None
    scale = 1 / np.sqrt(x.mean(axis=0) + 1e-5)
    scale[hf.WIDTH:] = 1 / (x[:, hf.WIDTH:].std(axis=0) + 1e-2)
    xs = x * scale.astype(np.float32)

    def slope_of_loss(w: np.ndarray) -> np.ndarray:
        s = xs @ w.astype(np.float32)
        wrong = hf.sigmoid(s[worse][:, None] - s[better])
        per_row = np.empty(len(y), np.float32)
        per_row[worse], per_row[better] = wrong.sum(axis=1), -wrong.sum(axis=0)
        return (per_row / np.float32(wrong.size)) @ xs + 1e-5 * w

    return hf.minimise(slope_of_loss, x.shape[1]) * scale


def train(docs: DataFrame, labels: DataFrame, block_rows: int = hf.BLOCK_ROWS, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality") -> RankingModel:
    """Fit on all labelled documents, in blocks of about ``block_rows``; the cut is counted over all of them.

    Without documents of both labels every score is one half.
    """
    known = hf.known_labels(labels, id_col, label_col)
    rows = hf.labelled_texts(docs, known, id_col, text_col)
    weights = hf.fit_in_blocks(rows, describe, fit_pairs, block_rows)
    if weights is None:
        return RankingModel(np.zeros(hf.WIDTH + SHAPE))
    shared = docs.sparkSession.sparkContext.broadcast(RankingModel(weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.concatenate([np.zeros(0), *(shared.value.raw(part)
                                                 for _, _, part in ta.slices(ta.from_arrow(batch.column(1))))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.rint(raw * STEPS).astype(np.int64))],
                                             names=["_label", "step"])

    # Scoring costs far more than a join, so only labelled texts are scored here.
    scored = rows.select("_label", "_text").mapInArrow(run, "_label int, step bigint")
    steps = (scored.groupBy("step")
             .agg(F.count("*").alias("n"), F.count_if(F.col("_label") == 0).alias("bad")).toPandas().sort_values("step"))
    raw, n, bad = steps["step"].to_numpy() / STEPS, steps["n"].to_numpy(), int(steps["bad"].sum())
    at = raw[np.searchsorted(np.cumsum(n), [bad, bad + 1])].mean()
    slope = 4 / (np.sqrt(np.average((raw - np.average(raw, weights=n)) ** 2, weights=n)) + 1e-9)
    return RankingModel(weights, slope, np.log(CUT / (1 - CUT)) - slope * at)


def rank(docs: DataFrame, model: RankingModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, score (0 to 1, higher is better) and predicted (1 from ``CUT`` up) for every row of ``docs``.

    NULL texts are scored as empty ones. Repeated rows each give a row; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ta.from_arrow(batch.column(1))
            score = np.concatenate([np.zeros(0), *(shared.value.score(part) for _, _, part in ta.slices(texts))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score), pa.array((score >= CUT).astype(np.int32))],
                names=[id_col, "score", "predicted"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, score double, predicted int")


def document_quality_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; one fifth of the ids is held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs.where(~held_out), spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    return rank(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
