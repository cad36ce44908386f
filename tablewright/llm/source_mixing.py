"""Mixing sources to target weights by pivotal rounding of copy counts.

Every source gets a target number of words. Each of its documents is owed the
same expected number of copies, target / source size, whose whole part is
taken outright. The fractional rest is settled by dependent rounding: two
documents trade probability, weighted by their sizes, until one of them holds
exactly zero or one more copy; the other carries what is left to the next
pair. A trade never changes the expected number of words, so a source ends
within one document of its target.

Trades run inside small blocks of documents. Each block passes its one
unsettled document to the next level, where such documents form blocks again,
until a single one is left per source: a reduction tree whose levels shrink by
``BLOCK``. Random numbers are hashes of the seed and the documents, so reruns
agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.plans.workspace import scratch_dir

BLOCK = 64
BUDGET = 1.5
MOST_COPIES = 2
WEIGHTS = (3, 1, 2)
WORD = r"[^\x20\x09-\x0D]+"

# One document joins a block: acc.open is the unsettled document, acc.done the settled ones.
# Probability p moves between the two in steps that keep size * p in total, until one is 0 or 1.
_TRADE = """aggregate(
  docs,
  named_struct('open', cast(null as struct<id: {id}, size: double, p: double>),
               'done', cast(array() as array<struct<id: {id}, extra: int>>)),
  (acc, d) -> CASE WHEN acc.open IS NULL THEN named_struct('open', named_struct('id', d.id, 'size', d.size, 'p', d.p),
                                                           'done', acc.done)
    ELSE element_at(transform(transform(
      array(named_struct(
        'up', least(acc.open.size * (1 - acc.open.p), d.size * d.p),
        'down', least(acc.open.size * acc.open.p, d.size * (1 - d.p)),
        'u', (xxhash64({seed}, acc.open.id, d.id) & 9007199254740991) / 9007199254740992D)),
      t -> named_struct(
        'a', acc.open.p + if(t.u * (t.up + t.down) < t.down, t.up, -t.down) / acc.open.size,
        'b', d.p - if(t.u * (t.up + t.down) < t.down, t.up, -t.down) / d.size,
        'a_ends', if(t.u * (t.up + t.down) < t.down,
                     acc.open.size * (1 - acc.open.p) <= d.size * d.p,
                     acc.open.size * acc.open.p <= d.size * (1 - d.p)))),
      r -> if(r.a_ends,
        named_struct('open', named_struct('id', d.id, 'size', d.size, 'p', least(greatest(r.b, 0D), 1D)),
                     'done', concat(acc.done, array(named_struct('id', acc.open.id, 'extra', cast(round(r.a) as int))))),
        named_struct('open', named_struct('id', acc.open.id, 'size', acc.open.size, 'p', least(greatest(r.a, 0D), 1D)),
                     'done', concat(acc.done, array(named_struct('id', d.id, 'extra', cast(round(r.b) as int))))))
    ), 1) END)"""


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, budget: float = BUDGET, most_copies: float = MOST_COPIES,
                   weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """source, source_size, n_docs and target per source of ``sizes`` (source, size).

    Sources in code point order, NULL last, take the weights in turn and share
    ``budget`` times all words. A target stops at ``most_copies`` times its
    source's size; what is cut off is shared again among the others by weight.
    In order of size per weight the sources that reach their limit come first,
    so one running sum finds them all.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("size").alias("n_docs"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    per = per.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1))
    need = F.col("source_size") * F.lit(float(most_copies))
    tight = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before = tight.rowsBetween(Window.unboundedPreceding, -1)
    after = tight.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = (F.sum("source_size").over(everything) * F.lit(float(budget))
            - F.coalesce(F.sum(need).over(before), F.lit(0.0)))
    per = per.withColumn("_level", left / F.sum("weight").over(after))
    full = need <= F.col("_level") * F.col("weight")
    key = F.struct((F.col("source_size") / F.col("weight")).alias("a"), F.col("source").isNull().alias("b"),
                   F.col("source").alias("c"), F.col("_level").alias("level"))
    level = F.min(F.when(~full, key)).over(everything).getField("level")
    target = F.least(need, F.coalesce(level * F.col("weight"), need))
    return per.select("source", "source_size", "n_docs", target.alias("target"))


def round_copies(owed: DataFrame, seed: int = 0, block: int = BLOCK) -> DataFrame:
    """Whole extra copies (id, extra) for rows of (source, id, size, p) with 0 < p < 1 and size > 0.

    The levels of the tree are written to the job's scratch folder, so a lost
    executor costs one level at most.
    """
    spark = owed.sparkSession
    kind = owed.schema["id"].dataType.simpleString()
    root = scratch_dir(spark, "copy-rounding")
    level, settled = 0, None
    while True:
        counts = owed.groupBy(F.col("source").alias("_source")).agg(F.count("id").alias("_n"))
        blocks = F.ceil(F.col("_n") / F.lit(float(block)))
        grouped = (owed.join(counts, F.col("source").eqNullSafe(F.col("_source")))
                   .select("source", "id", "size", "p", blocks.alias("_blocks"),
                           F.pmod(F.xxhash64("id", F.lit(seed + level)), blocks).alias("_block"))
                   .groupBy("source", "_blocks", "_block")
                   .agg(F.array_sort(F.collect_list(F.struct("id", "size", "p"))).alias("docs"))
                   .withColumn("_r", F.expr(_TRADE.format(id=kind, seed=seed + level))))
        path = f"{root}/level-{level}"
        grouped.select("source", F.col("_blocks").alias("blocks"), "_r.open", "_r.done").write.parquet(path)
        done = spark.read.parquet(path)
        part = done.select(F.explode("done").alias("d")).select("d.id", "d.extra")
        settled = part if settled is None else settled.unionByName(part)
        # A source whose documents all met in one block is finished: its last document is drawn by its own chance.
        last = done.where("blocks = 1").select(
            "open.id", (F.expr(f"(xxhash64({seed}, open.id) & 9007199254740991) / 9007199254740992D") < F.col("open.p"))
            .cast("int").alias("extra"))
        settled = settled.unionByName(last)
        owed = done.where("blocks > 1").select("source", "open.*")
        level += 1
        if owed.isEmpty():
            return settled


def mix(docs: DataFrame, budget: float = BUDGET, most_copies: float = MOST_COPIES,
        weights: tuple[float, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """doc_id, source, size, source_size, target, copies and taken (size times copies) for every document.

    ``docs`` has doc_id, text and source. NULL and empty texts have size 0 and
    no copies; NULL is a source of its own. Rows that repeat a doc_id share the
    copies drawn for it, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = f"{scratch_dir(spark, 'document-sizes')}/sizes"
    docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).write.parquet(path)
    sizes = spark.read.parquet(path)
    targets = source_targets(sizes, budget, most_copies, weights).withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    planned = (sizes.join(targets, F.col("source").eqNullSafe(F.col("_source")), "left")
               .withColumn("_rate", F.when(F.col("size") > 0, rate).otherwise(F.lit(0.0)))
               .withColumn("_whole", F.floor(F.col("_rate") + 1e-12)))
    part = F.greatest(F.col("_rate") - F.col("_whole"), F.lit(0.0))
    owed = (planned.where((part > 1e-9) & F.col("doc_id").isNotNull())
            .groupBy("source", F.col("doc_id").alias("id"))
            .agg(F.sum("size").cast("double").alias("size"), F.max(part).alias("p")))
    extra = round_copies(owed, seed).groupBy("id").agg(F.max("extra").alias("extra"))
    copies = (F.col("_whole") + F.coalesce(F.col("extra"), F.lit(0))).cast("long")
    return (planned.join(extra, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", "source", "size", "source_size", F.col("target").cast("double").alias("target"),
                    copies.alias("copies"), (F.col("size") * copies).alias("taken")))


def document_mix_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    return mix(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, one row per copy, with the number of the copy.

    The number is the last column, ``copy``, or ``copy_`` with as many underscores
    as it takes where the documents have a column of that name.
    """
    taken = mix(docs).where("copies > 0").select(F.col("doc_id").alias("_id"), "copies").groupBy("_id").agg(
        F.max("copies").alias("_copies"))
    name = "copy"
    while name in docs.columns:
        name += "_"
    number = F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))
    return docs.join(taken, F.col("doc_id") == F.col("_id")).select(*[docs[c] for c in docs.columns], number.alias(name))
