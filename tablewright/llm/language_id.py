"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are reduced to lower-case letters and single gaps, and every run of one
to three characters is hashed into a fixed number of features. Training counts
features per language; the table of log probabilities (features x languages)
is bounded in size, with fewer features for very many languages, and is sent to
every task. A text's score per language is the sum of the table's rows over its
n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import text_arrays as ta
from tablewright.operators.joins import small_side

FEATURES = 1 << 15
ROWS_PER_LANGUAGE = 1_000
MOST_CELLS = 1 << 23  # features x languages


def features(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature index of every 1- to 3-character run, where each text's features begin, and its number of letters."""
    chars, bounds = ta.characters(texts)
    chars = ta.letter_codes()[chars]
    letters = chars != 32
    keep = letters | np.concatenate(([True], letters[:-1])) if len(letters) else letters
    where = np.concatenate(([0], np.cumsum(keep)))
    n_letters = np.diff(np.concatenate(([0], np.cumsum(letters)))[bounds])
    chars, bounds = chars[keep].astype(np.uint64), where[bounds]
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    one = chars * np.uint64(0x9E3779B1) + np.uint64(1)
    parts, owners = [one], [owner]
    for n in (2, 3):
        if len(chars) >= n:
            code = sum(chars[k:len(chars) - n + 1 + k] << np.uint64(21 * k) for k in range(n))
            same = owner[:len(chars) - n + 1] == owner[n - 1:]
            parts.append((code * np.uint64(0x9E3779B97F4A7C15) + np.uint64(n))[same])
            owners.append(owner[:len(chars) - n + 1][same])
    index = ((np.concatenate(parts) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(49)).astype(np.int64) % FEATURES
    return index, np.concatenate(owners), n_letters


@dataclass
class LanguageModel:
    languages: list[str]
    log_prob: np.ndarray  # features x languages; their number is a power of two up to FEATURES
    log_prior: np.ndarray

    def predict(self, texts: ta.Texts) -> tuple[list[str], np.ndarray]:
        """Likeliest language and its posterior probability; ``und`` and 0 for texts without letters."""
        names: list[str] = []
        scores = []
        for _, _, part in ta.slices(texts):
            index, owner, n_letters = features(part)
            index %= len(self.log_prob)
            total = np.stack([np.bincount(owner, self.log_prob[index, k], len(part))
                              for k in range(len(self.languages))], axis=1) + self.log_prior
            best = total.argmax(axis=1)
            posterior = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            names += [self.languages[b] if n else "und" for b, n in zip(best, n_letters)]
            scores.append(np.where(n_letters > 0, posterior, 0.0))
        return names, np.concatenate(scores) if scores else np.zeros(0)


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit on all texts of a language, or on about ``rows_per_language`` of them picked by a hash of the id.

    Every language that occurs is learned. Rows without a language are left
    out; rows that repeat an id are picked together.
    """
    known = labelled.where(F.col(lang_col).isNotNull())
    rows = known.groupBy(F.col(lang_col).alias("_lang")).agg(F.count("*").alias("_rows"))
    place = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)).cast("double")
    sample = (known.select(id_col, text_col, lang_col).join(small_side(rows), F.col(lang_col) == F.col("_lang"))
              .where(place * F.col("_rows") < rows_per_language * (1 << 30)))
    width = min(FEATURES, 1 << (MOST_CELLS // max(1, rows.count())).bit_length() - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        rows: dict[str, int] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for i, j, part in ta.slices(ta.from_arrow(batch.column(0))):
                index, owner, _ = features(part)
                for lang in set(langs[i:j]):
                    mine = langs[i:j] == lang
                    got = np.bincount(index[mine[owner]] % width, minlength=width)
                    totals[lang] = totals.get(lang, 0) + got
                    rows[lang] = rows.get(lang, 0) + int(mine.sum())
        for lang, got in totals.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang], "texts": [rows[lang]],
                                              "counts": [got.astype(np.int64)]})

    parts = (sample.select(text_col, lang_col).mapInArrow(count, "lang string, texts bigint, counts array<bigint>")
             .select("lang", "texts", F.posexplode("counts").alias("feature", "n")).where("n > 0 or feature = 0"))
    found = parts.groupBy("lang", "feature").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")).toPandas()
    languages = sorted(set(found["lang"]))
    counts = np.zeros((width, len(languages)))
    place = found["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)
    counts[found["feature"].to_numpy(), place] = found["n"].to_numpy()
    texts = np.zeros(len(languages))
    first = (found["feature"] == 0).to_numpy()
    texts[place[first]] = found["texts"].to_numpy()[first]
    log_prob = np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * width)) if languages else counts
    return LanguageModel(languages, log_prob.astype(np.float32), np.log(np.maximum(texts, 1) / max(texts.sum(), 1)))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, lang_pred and score for every row of ``docs``.

    NULL texts, texts without letters and any text under a model that saw no
    labelled rows are ``und`` with score 0. Ties go to the first language by
    name. Repeated rows each give a row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            names, scores = (shared.value.predict(ta.from_arrow(batch.column(1))) if shared.value.languages
                             else (["und"] * n, np.zeros(n)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                             names=[id_col, "lang_pred", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, lang_pred string, score double")


def document_languages_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; one third of the ids is held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
