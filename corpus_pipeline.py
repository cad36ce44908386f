"""From raw documents to a training mix: quality, near copies, repeated passages, benchmark leaks and source weights.

Every stage takes the documents its predecessor kept and returns what is left;
between stages the documents are written as Parquet under the session's
checkpoint folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.decontamination import drop_leaks
from tablewright.llm.near_duplicates import keep_one_of_each
from tablewright.llm.quality_rules import keep_good
from tablewright.llm.source_mixing import mix_documents
from tablewright.llm.suffix_dedup import cut_repeats
from tablewright.plans.workspace import scratch_dir

STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("source weights", mix_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix made of the documents in ``sf_dir``: their columns and the number of the copy."""
    root = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{root}/stage-{place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
