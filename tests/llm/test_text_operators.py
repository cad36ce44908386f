"""Text operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from tablewright.llm import decontamination, near_duplicates, quality_rules, source_mixing, suffix_dedup, token_counts
from tablewright.llm import text_arrays as ta
from tablewright.llm.archive_fixity import audit
from tablewright.llm.byte_words import WordEncoder
from tablewright.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_tokens string"


def made_texts(seed: int, n: int) -> list[str | None]:
    """Made-up texts with copies, edits, shared passages and odd ones."""
    pick = random.Random(seed)
    words = ["".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 7))) for _ in range(400)]
    passage = " ".join(pick.choices(words, k=40))
    texts: list[str | None] = [None, "", "  \n", "one", "one two", "ONE two", "x " * 500]
    while len(texts) < n:
        kind = pick.random()
        if kind < 0.4 and len(texts) > 10:
            old = (pick.choice(texts) or "a b").split(" ")
            old[pick.randrange(len(old))] = pick.choice(words)
            texts.append(" ".join(old))
        elif kind < 0.5:
            texts.append(pick.choice(texts))
        else:
            body = pick.choices(words, k=pick.randint(1, 120))
            texts.append(" ".join(body) + (f"\n{passage}" if kind > 0.8 else "\n" + " ".join(body[:9])))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b", "c"][i % 4], "clash") for i, t in enumerate(made_texts(3, 250))]
    return spark.createDataFrame(rows, SCHEMA)


def as_dict(docs) -> dict[int, str | None]:
    return {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}


def test_base_measures(docs):
    texts = list(as_dict(docs).values())
    got = quality_rules.measure(ta.from_strings(texts))
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert got["n_words"][i] == len(words)
        assert got["word_chars"][i] == sum(map(len, words))
        assert got["n_repeat_words"][i] == len(covered)
        assert got["n_dup_lines"][i] == len(lines) - len(set(lines))


@pytest.mark.parametrize(("shingle", "percent"), [(3, 90), (5, 80)])
def test_near_duplicate_components_match_all_pairs(docs, shingle, percent):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    sets = {}
    for i, text in as_dict(docs).items():
        w = WORD.findall((text or "").translate(lower))
        sets[i] = {tuple(w[k:k + shingle]) for k in range(len(w) - shingle + 1)} if len(w) >= shingle else (
            {tuple(w)} if w else set())
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = near_duplicates.near_duplicate_components(docs, shingle, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_links_grow_with_the_members_of_a_group(spark):
    pick = random.Random(6)
    words = ["".join(pick.choices(string.ascii_lowercase, k=6)) for _ in range(400)]
    for members in (100, 300):
        # Made-up near copies of two texts in one group whose leader links to none of them.
        rows = [(0, " ".join(pick.choices(words, k=200)))]
        for k in range(members):
            text = (words[:200] if k % 2 else words[200:]).copy()
            text[pick.randrange(200)] = pick.choice(words)
            rows.append((k + 1, " ".join(text)))
        texts = spark.createDataFrame(rows, "id long, text string")
        groups = texts.selectExpr("id as node", "0L as component")
        found = near_duplicates.links(texts, groups)
        assert found.count() <= 2 * members
        sizes = connected_components(found).groupBy("component").count().collect()
        assert sorted((r.component, r["count"]) for r in sizes) == [(1, members // 2), (2, members // 2)]


def test_repeated_passages_match_brute_force(docs):
    seen, want = set(), {}
    for i, text in sorted(as_dict(docs).items()):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 99):
            if raw[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(raw[p:p + 100])
        runs = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        want[i] = (len(raw), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(raw, gone) if not g)).hexdigest())
    got = suffix_dedup.remove_repeats(docs, batches=4).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want


def test_rows_that_repeat_a_document_lose_nothing(spark):
    text = " ".join(str(i * i) for i in range(100))
    rows = [(1, text), (1, text), (2, text[:200] + " and more"), (3, text)]
    got = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(1, 0), (1, 0), (2, 200), (3, len(text))]


def test_chunked_token_counts_match_whole_texts():
    pytest.importorskip("tokenizers")
    os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    words = WordEncoder(token_counts.read_tokenizer())
    whole = WordEncoder(token_counts.read_tokenizer())
    whole.by_word = False
    pick = random.Random(5)
    for _ in range(200):
        text = "".join(pick.choice(["ab ", " " * pick.randint(1, 90), pick.choice(["<|endoftext|>", " "]), "it's", "é",
                                    pick.choice("字ab"), "x" * pick.randint(1, 200), "\n\n", "12", "\x1c", "\x85", "²½", "ª_",
                                    "'LL", " 're", "\xa0 "]) for _ in range(pick.randint(1, 60)))
        want = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.ids(text), "<u4").tolist() == want
        for encoder in (words, whole):
            assert token_counts.count(encoder, text, pick.choice([40, 300]), pick.choice([4, 60])) == len(want)


def test_mix_keeps_sources_near_their_targets(docs):
    rows = source_mixing.mix(docs).collect()
    again = source_mixing.mix(docs).collect()
    assert sorted((r.doc_id, r.taken) for r in rows) == sorted((r.doc_id, r.taken) for r in again)
    assert len(rows) == docs.count() and all(r.taken <= 2 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        mine = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= max(r["size"] for r in mine)


def test_leaks_are_found_with_other_values_but_not_with_inconsistent_ones(spark):
    ask = "If {0} has {1} apples and gives {2} apples to Tom then how many apples does {3} keep after 3 days"
    items = spark.createDataFrame([(1, ask.format("Anna", 12, 5, "Anna")), (2, None), (3, "short")],
                                  "item_id long, text string")
    texts = ["Some words first. " + ask.format("Maria", 40, 7, "Maria") + ", they said.",
             ask.format("Maria", 40, 7, "Peter"), "nothing to see here " * 9, "", None]
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items)
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(0, 1)]


def leaks(spark, item: str, *texts: str) -> list[int]:
    """Places of the texts in which the item is found."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    return sorted(r.doc_id for r in found.collect())


def test_leaks_are_found_with_other_names_at_sentence_starts(spark):
    # Made-up questions.
    ask = ("{0} has 12 apples in a basket on the kitchen table. {1} gives her 5 more apples from the old garden "
           "tree. {2} eats 3 of them before they walk to school.")
    item = ask.format("Anna", "Ben", "Carl")
    assert leaks(spark, item, ask.format("Maria", "Peter", "Otto"), item.lower(), item, "Nothing. " * 30) == [0, 1, 2]
    assert leaks(spark, item.lower(), item) == [0]


def test_leaks_are_found_with_a_word_more_or_less(spark):
    # Made-up questions.
    item = ("a farmer keeps some hens in a yard behind the house and Anna takes all the eggs to the market "
            "every week so how many eggs are sold when half of the hens lay nothing")
    assert leaks(spark, item, item.replace("takes all", "takes nearly all"), item.replace("takes all the", "takes the"),
                 item.replace("Anna", "Mary Ann"), item[:len(item) // 3]) == [0, 1, 2]


def test_verbatim_leaks_are_found_with_one_value_altered(spark):
    # A made-up question.
    item = ("When Anna walks to the old mill by the river with 12 friends then all of them sing and Anna pays "
            "for the bread while the miller counts how many loaves each of the 12 friends can carry home")
    assert leaks(spark, item, item.replace("Anna pays", "Eva pays"), item.replace("the 12 friends", "the 13 friends"),
                 item.replace("When Anna", "When Maria").replace("Anna pays", "Eva pays").replace("12", "40")) == [0, 1]


def test_short_items_and_items_of_numbers_are_found_word_for_word(spark):
    # Made-up questions.
    for item in ("What is 12 plus 30?", "Add 1 2 3 4 and 5 6 7 8 to 9 10 11 12"):
        assert leaks(spark, item, f"Some words. {item} And more.", item.lower(), item.replace("12", "13"), "What is") == [0, 1]


def test_audit_finds_each_damaged_record(spark):
    schema = "archive string, offset long, payload binary"
    good = [(f"f{i % 3}", i * 1000, bytes([i % 250]) * 50) for i in range(600)]
    bad = [r for r in good if r[1] != 7000] + [("f1", 5, b"new"), ("f2", None, b"lost place")]
    bad = [(a, o, b"x" if o == 300_000 else p) for a, o, p in bad]
    got = audit(spark.createDataFrame(good + good[:5], schema), spark.createDataFrame(bad, schema)).collect()
    assert sorted((r.archive, r.offset, r.status) for r in got) == [
        ("f0", 300_000, "changed"), ("f1", 5, "extra"), ("f1", 7000, "missing")]


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 150)}


def test_components_work_out_their_edges_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    edges = spark.range(1, 1001, 1, 4).selectExpr("id AS a", "id DIV 2 AS b").mapInArrow(count, "a long, b long")
    assert {r.component for r in connected_components(edges).collect()} == {0}
    assert seen.value == 1000


def test_operators_accept_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicate_components(empty).count() == 0
    assert suffix_dedup.remove_repeats(empty).count() == 0
    assert source_mixing.mix(empty).count() == 0
    model = quality_rules.QualityModel(np.zeros(1))
    assert quality_rules.assess(empty, model).count() == 0
