"""Learned text models against plainly written counterparts, on made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.llm import hashed_features as hf
from tablewright.llm import language_id, quality_ranking, quality_rules
from tablewright.llm import text_arrays as ta

LABELS = "doc_id long, quality int"


def made_language(seed: int, syllables: int = 12) -> list[str]:
    """Words of a made-up language with its own syllables."""
    pick = random.Random(seed)
    parts = ["".join(pick.choice("abcdefghijklmnopqrstuvwxyzäéñ") for _ in range(3)) for _ in range(syllables)]
    return ["".join(pick.choices(parts, k=pick.randint(1, 3))) for _ in range(40)]


def runs(text: str) -> list[str]:
    """Every run of one to three characters of the lower-case letters with single gaps."""
    letters = "".join(c.lower() if c.isalpha() else " " for c in text)
    kept = "".join(c for k, c in enumerate(letters) if c != " " or k == 0 or letters[k - 1] != " ")
    return [kept[k:k + n] for n in (1, 2, 3) for k in range(len(kept) - n + 1)]


def test_language_model_agrees_with_plain_naive_bayes(spark):
    pick = random.Random(0)
    rows = []
    for lang in range(3):
        words = made_language(lang)
        rows += [(len(rows) + k, " ".join(pick.choices(words, k=pick.randint(1, 12))).title() + ", 12.", f"l{lang}", 0)
                 for k in range(40 * (lang + 1))]
    table = spark.createDataFrame(rows + [(999, "x", None, 0), (998, None, "l1", 0)], "doc_id long, text string, lang string, _rows int")
    model = language_id.train(table)
    counts = {f"l{k}": Counter() for k in range(3)}
    for _, text, lang, _ in rows:
        counts[lang].update(runs(text))
    texts = Counter(r[2] for r in rows) + Counter({"l1": 1})

    def plain(text: str) -> tuple[str, float]:
        total = {}
        for lang, seen in counts.items():
            everything = sum(seen.values()) + 0.5 * language_id.FEATURES
            total[lang] = math.log(texts[lang] / sum(texts.values())) + sum(
                math.log((seen[r] + 0.5) / everything) for r in runs(text))
        best = max(total, key=total.get)
        return best, 1 / sum(math.exp(v - total[best]) for v in total.values())

    asked = [r[1] for r in rows[::7]] + [" ".join(made_language(0)[:2] + made_language(2)[:2])]
    names, scores = model.predict(ta.from_strings(asked))
    for text, name, score in zip(asked, names, scores):
        want, posterior = plain(text)  # keeps apart the few runs that share a hashed feature
        assert name == want and abs(score - posterior) < 0.02
    assert model.predict(ta.from_strings([None, "", "12 ."]))[0] == ["und"] * 3


def test_the_rarest_of_many_languages_is_learned(spark):
    pick = random.Random(1)
    words = {f"l{k:03}": made_language(k) for k in range(300)}
    rows = [(k, " ".join(pick.choices(w, k=30)), lang) for lang, w in words.items() for k in range(5 if lang != "l123" else 1)]
    rows += [(k, " ".join(pick.choices(words["l000"], k=30)), "l000") for k in range(3000)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows_per_language=50)
    assert len(model.languages) == 300
    asked = ["l123", "l000", "l299"]
    assert model.predict(ta.from_strings([" ".join(words[a][:25]) for a in asked]))[0] == asked


@pytest.fixture(scope="module")
def graded(spark):
    """Made-up documents: good ones of varied words, bad ones of few words and symbols."""
    pick = random.Random(2)
    good, bad = made_language(5, 40), [*made_language(6, 4), "$$$", "|"]
    rows = [(k, " ".join(pick.choices(good if k % 2 else bad, k=60)) + f" {k}", "x") for k in range(400)]
    docs = spark.createDataFrame(rows + [(900, None, "x"), (901, "", "x")], "doc_id long, text string, _label string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(0, 300)] + [(1, 1), (5000, 1), (2, None)], LABELS)
    return docs, labels


def test_quality_rules_keep_good_documents(spark, graded):
    docs, labels = graded
    model = quality_rules.train(docs, labels)
    rows = {r.doc_id: r for r in quality_rules.assess(docs, model).collect()}
    right = sum(rows[k].kept == bool(k % 2) for k in range(300, 400))
    assert right >= 98
    for r in rows.values():
        failed = r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words
        assert r.base_failed == failed and r.kept == (not failed and r.quality_score >= 0.5)
    assert not rows[900].kept and not rows[901].kept


def test_quality_ranking_orders_held_out_documents(spark, graded):
    docs, labels = graded
    model = quality_ranking.train(docs, labels)
    score = {r.doc_id: r.score for r in quality_ranking.rank(docs, model).collect()}
    held = range(300, 400)
    pairs = [(score[a], score[b]) for a in held if a % 2 for b in held if not b % 2]
    assert np.mean([a > b for a, b in pairs]) > 0.98
    assert all(0 <= s <= 1 for s in score.values()) and set(score) == {*range(400), 900, 901}
    nothing = quality_ranking.train(docs, labels.where("quality > 1"))
    assert quality_ranking.rank(docs.limit(0), nothing).count() == 0
    assert len({r.score for r in quality_ranking.rank(docs, nothing).collect()}) == 1


def test_only_labelled_documents_are_scored_to_find_the_cut(graded, monkeypatch):
    docs, labels = graded
    scored, score = [], type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda rows, *a, **k: scored.append(rows.count()) or score(rows, *a, **k))
    quality_ranking.train(docs, labels)
    assert scored == [300]


@pytest.fixture(scope="module")
def late_signal(spark):
    """Made-up documents; only those whose hashed ids come after the first 1,500 of a label differ between labels."""
    ids = spark.range(3600).withColumn("label", F.col("id") % 2)
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("id")))
    told = F.when(F.col("label") == 1, "amber lantern meadow").otherwise("cobalt gravel siphon")
    text = F.concat(F.lit("one two three four five six seven eight nine ten "), F.when(place > 1500, told).otherwise(""))
    rows = ids.select(F.col("id").alias("doc_id"), text.alias("text"), F.col("label").cast("int").alias("quality")).cache()
    return rows.select("doc_id", "text"), rows.select("doc_id", "quality")


@pytest.mark.parametrize("learned", [quality_ranking, quality_rules])
def test_every_labelled_document_is_learned_from(late_signal, learned):
    model = learned.train(*late_signal)
    texts = ta.from_strings([f"one two three four five six seven eight nine ten {end}"
                             for end in ("amber lantern meadow", "cobalt gravel siphon")])
    good, bad = model.score(texts) if learned is quality_ranking else model.probability(texts)
    assert good > bad + 0.2


def test_a_rare_label_is_in_every_block(spark):
    rows = spark.range(1000).selectExpr("id AS _id", "'a' AS _text", "int(id >= 5) AS _label")
    seen = hf.fit_in_blocks(rows, lambda texts: np.zeros((len(texts), 1), np.float32),
                            lambda x, y: np.array([(y == 0).sum(), (y == 1).sum()], float), block_rows=100)
    assert seen.tolist() == [5, 99.5]
