"""Quality rules for documents: fixed limits on length and repetition, then a calibrated classifier.

The base measures (words, characters, symbols, repeated lines and repeated word
windows) are exact counts over the whole text. Documents within the fixed
limits are kept if a logistic regression over hashed words and character
n-grams, trained on labelled rows and calibrated on rows it did not train on,
gives them at least ``KEEP_FROM`` probability of good quality.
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

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW = 5
KEEP_FROM = 0.5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def measure(texts: ta.Texts) -> dict[str, np.ndarray]:
    """The base measures of each text."""
    out = {name: [np.zeros(0, np.int64)] for name in MEASURES}
    for _, _, part in ta.slices(texts):
        n = len(part)
        salt = ta.mix(np.arange(1, n + 1, dtype=np.uint64))
        starts, ends = ta.words(part)
        bounds = ta.per_text(part, starts)

        def total(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(flags)))[at])

        in_word = np.zeros(len(part.data) + 1, np.int8)
        in_word[starts] = 1
        np.subtract.at(in_word, ends, 1)
        in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)
        out["n_words"].append(np.diff(bounds))
        out["word_chars"].append(total(in_word & ((part.data & 0xC0) != 0x80), part.offsets))
        out["n_symbols"].append(total(_SYMBOL[part.data], part.offsets))

        line_starts, line_ends = ta.spans(part, part.data == 10)
        holds_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        line_starts, line_ends = line_starts[holds_word], line_ends[holds_word]
        owner = np.searchsorted(part.offsets, line_starts, "right") - 1
        keys = ta.mix(ta.hash_spans(part, line_starts, line_ends) ^ salt[owner])
        first = np.unique(keys, return_index=True)[1]
        out["n_dup_lines"].append(np.bincount(owner, minlength=n) - np.bincount(owner[first], minlength=n))

        windows, at = ta.ngrams(ta.hash_spans(part, starts, ends), bounds, WINDOW)
        owner = np.repeat(np.arange(n), np.diff(bounds))
        at = at[_repeated(ta.mix(windows ^ salt[owner[at]]))]
        covered = np.zeros(len(starts) + 1, np.int64)
        np.add.at(covered, at, 1)
        np.subtract.at(covered, at + WINDOW, 1)
        out["n_repeat_words"].append(total(np.cumsum(covered[:-1]) > 0, bounds))
    return {name: np.concatenate(parts).astype(np.int64) for name, parts in out.items()}


@dataclass
class QualityModel:
    """Weights over hashed features with the slope and offset that turn their sum into a probability."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 40.0

    def probability(self, texts: ta.Texts) -> np.ndarray:
        return hf.sigmoid(self.slope * hf.linear_scores(texts, self.weights) + self.offset)


def fit_calibrated(x: np.ndarray, y: np.ndarray) -> np.ndarray | None:
    """Weights and offset whose sum is the log odds of good quality; every fifth row of a label only calibrates."""
    if len(set(y)) < 2 or min(np.bincount(y.astype(int))) < 5:
        return None
    held = np.zeros(len(y), bool)
    for label in (0, 1):
        held[np.flatnonzero(y == label)[::5]] = True
    scale = (1 / np.sqrt(x.mean(axis=0) + 1e-5)).astype(np.float32)
    xs, ys = x[~held] * scale, y[~held]
    share = np.where(ys == 1, 0.5 / ys.sum(), 0.5 / (1 - ys).sum())

    def slope_of_loss(w: np.ndarray) -> np.ndarray:
        wrong = (hf.sigmoid(xs @ w[:-1].astype(np.float32) + w[-1]) - ys) * share
        return np.append(wrong.astype(np.float32) @ xs + 1e-5 * w[:-1], wrong.sum())

    fitted = hf.minimise(slope_of_loss, hf.WIDTH + 1)
    weights = fitted[:-1] * scale
    raw = x[held] @ weights + fitted[-1]
    goal = np.where(y[held] == 1, 1 - 1 / (y[held].sum() + 2), 1 / ((1 - y[held]).sum() + 2))

    def calibration(w: np.ndarray) -> np.ndarray:
        wrong = hf.sigmoid((1 + w[0]) * raw + w[1]) - goal
        return np.array([wrong @ raw, wrong.sum()]) / len(raw)

    slope, offset = hf.minimise(calibration, 2)
    return np.append((1 + slope) * weights, (1 + slope) * fitted[-1] + offset)


def train(docs: DataFrame, labels: DataFrame, block_rows: int = hf.BLOCK_ROWS, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on all labelled documents, in blocks of about ``block_rows`` whose log odds are averaged.

    Without documents of both labels the model passes everything.
    """
    rows = hf.labelled_texts(docs, hf.known_labels(labels, id_col, label_col), id_col, text_col)
    found = hf.fit_in_blocks(rows, hf.matrix, fit_calibrated, block_rows)
    return QualityModel(np.zeros(hf.WIDTH)) if found is None else QualityModel(found[:-1], offset=found[-1])


def assess(docs: DataFrame, model: QualityModel, keep_from: float = KEEP_FROM, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """``id_col``, the base measures, base_failed, quality_score and kept for every row of ``docs``.

    A NULL or empty text has no words and fails. Repeated rows each give a row;
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ta.from_arrow(batch.column(1))
            found = measure(texts)
            failed = ((found["n_words"] < LEAST_WORDS)
                      | (100 * found["n_repeat_words"] > MOST_REPEATED_PERCENT * found["n_words"]))
            score = shared.value.probability(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(found[m]) for m in MEASURES), pa.array(failed), pa.array(score),
                 pa.array(~failed & (score >= keep_from))],
                names=[id_col, *MEASURES, "base_failed", "quality_score", "kept"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {id_type}, {', '.join(f'{m} bigint' for m in MEASURES)}, base_failed boolean, "
             "quality_score double, kept boolean")


def document_rules_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Base measures and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return assess(docs, train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules, with all their columns.

    A row is judged by its own text, so rows that repeat an id are kept or
    dropped one by one.
    """
    ta.use_small_batches(spark)
    model = spark.sparkContext.broadcast(train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))

    @F.arrow_udf("boolean")
    def good(column: pa.Array) -> pa.Array:
        texts = ta.from_arrow(column)
        found = measure(texts)
        return pa.array((found["n_words"] >= LEAST_WORDS)
                        & (100 * found["n_repeat_words"] <= MOST_REPEATED_PERCENT * found["n_words"])
                        & (model.value.probability(texts) >= KEEP_FROM))

    return docs.where(good("text"))
