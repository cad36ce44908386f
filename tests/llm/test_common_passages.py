"""Repeated passages that stand in every document."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewright.llm.suffix_dedup import remove_repeats


def test_a_passage_in_every_document_stays_in_the_first_only(spark):
    passage = "the same notice stands at the end of every page of this made-up site, whatever else the page is about. " * 3
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.concat(F.sha2(F.col("id").cast("string"), 256), F.lit(passage))
                                   .alias("text")).repartition(5)
    seen, want = set(), {}
    for row in sorted(docs.collect()):
        gone = set()
        for p in range(len(row.text) - 99):
            if row.text[p:p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(row.text[p:p + 100])
        want[row.doc_id] = len(gone)
    assert {r.doc_id: r.n_removed for r in remove_repeats(docs).collect()} == want
    assert all(n >= len(passage) for i, n in want.items() if i)
