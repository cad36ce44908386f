"""Exact similarity join of documents by the overlap of their word shingles.

Two documents link when the Jaccard similarity of their shingle sets is at
least 0.9. Documents with equal sets are one class. Classes that hold too many
shingles of their own to link with anything are settled at once. The others are
put into groups of similar ones, then a token-group matrix decides which groups
need a closer look:

1. Linked sets of up to n shingles differ in at most H = 2n/19 of them. Cutting
   the shingles into more than H/2 parts by hash leaves a part with one
   difference at most, and so two thirds of that part equal. Classes that agree
   on two thirds of a part are put into one group; no link ever crosses groups.
2. A group is stored as its leader (its smallest document) and, per member, the
   shingles in which it differs from the leader. Together these are the
   group's row of the matrix: every shingle with the number of members that
   hold it. Members that link to the leader are settled by that alone.
3. Of the members left, the smallest one leads in turn and settles those that
   link to it, as long as each turn settles a fair part of them.
4. For a member that does not link to the first leader, the shingles that nobody
   else in the group has bound its overlap with the group. Only if 90 % of its
   set can be shared is the group opened for it, and then it meets only members
   of other leaders that share one of its rarest differences. These pairs are
   checked exactly.

Work and storage follow the number of documents, not the square of a group's
size, and no pair above the threshold is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm import text_arrays as ta
from tablewright.llm.components import connected_components
from tablewright.operators.joins import small_side
from tablewright.plans.workspace import scratch_dir

SHINGLE = 3
SIMILAR = 90  # percent
SIZE_STEP = 1.25
FIRST_LOOK = 1.5  # shingles counted at first, as a multiple of those that may differ
TWO_OF_THREE = np.array([[0, 1, 1], [1, 0, 1], [1, 1, 0]], np.uint64)
HOT_IN_SAMPLE = 50
SAMPLE = 100
SALTS = 64
ROWS_AT_ONCE = 500
FAIR_PART = 0.25
MOST_BROADCAST_ROWS = 2_000_000


def shingle_sets(texts: ta.Texts, shingle: int = SHINGLE) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z in lower case; a text of fewer words is one shingle."""
    out: list[np.ndarray] = []
    for _, _, part in ta.slices(texts):
        starts, ends = ta.words(part)
        bounds = ta.per_text(part, starts)
        word = ta.hash_spans(part, starts, ends, ta.LOWER_ASCII)
        grams, first = ta.ngrams(word, bounds, shingle)
        at = np.searchsorted(first, bounds)
        for i in range(len(part)):
            n = bounds[i + 1] - bounds[i]
            if 0 < n < shingle:
                out.append(ta.ngrams(word[bounds[i]:bounds[i + 1]], np.array([0, n]), int(n))[0])
            else:
                out.append(np.unique(grams[at[i]:at[i + 1]]))
    return out


def similar(common: int, union: int, percent: int) -> bool:
    return 100 * common >= percent * union


def most_different(total: int, percent: int) -> int:
    """Most shingles in which two linked sets of ``total`` shingles together can differ."""
    return total * (100 - percent) // (100 + percent)


def _part_hashes(tokens: np.ndarray, parts: int) -> np.ndarray:
    """A hash of the tokens in each part, zero for a part that holds none."""
    part = ((tokens >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)
    low = np.bincount(part, (tokens & np.uint64(0xFFFFFFFF)).astype(float), parts).astype(np.uint64)
    high = np.bincount(part, (tokens >> np.uint64(32)).astype(float), parts).astype(np.uint64)
    return np.where(np.bincount(part, minlength=parts) > 0, ta.mix(ta.mix(low) + high), np.uint64(0))


def _names(count: int, level: int, kind: int) -> np.ndarray:
    return ta.mix(np.arange(count, dtype=np.uint64) + np.uint64((level << 34) + (kind << 32)))


def _level_keys(tokens: np.ndarray, level: int, differ: int) -> Iterator[np.ndarray]:
    """Keys of which two sets with up to ``differ`` differences share one at least.

    Of more than ``differ / 2`` parts, one holds a single difference at most. Cut in
    three, it leaves two thirds untouched, so each part has a key for every two
    of its thirds. A set with too many empty thirds for that to be certain also
    has a key for each of more than ``differ`` small parts, and if too many of
    those are empty, one that all such sets share.
    """
    parts = (differ // 2 + 1) * 11 // 10 + 3
    pairs = _part_hashes(tokens, 3 * parts).reshape(parts, 3) @ TWO_OF_THREE
    yield ta.mix(pairs + _names(3 * parts, level, 0).reshape(parts, 3))[pairs != 0]
    if 2 * np.count_nonzero((pairs != 0).all(axis=1)) > differ:
        return
    small = _part_hashes(tokens, differ + 3)
    yield ta.mix(small + _names(differ + 3, level, 1))[small != 0]
    if np.count_nonzero(small) <= differ:
        yield _names(1, level, 2)


def part_keys(tokens: np.ndarray, percent: int = SIMILAR) -> np.ndarray:
    """Keys of one set's parts; two linked sets that are not equal have at least one key in common.

    Sizes fall into narrow classes. A set has keys in its own class and in those
    of all larger sets that it could link to.
    """
    n, keys = len(tokens), []
    level = int(np.floor(np.log(max(n, 1)) / np.log(SIZE_STEP) + 1e-9))
    while n and 100 * n >= percent * (SIZE_STEP ** level - 1):
        differ = most_different(2 * int(np.ceil(SIZE_STEP ** (level + 1))), percent)
        if differ:
            keys.extend(_level_keys(tokens, level, differ))
        level += 1
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _set_rows(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, part in ta.slices(ta.from_arrow(batch.column(1))):
                sets = shingle_sets(part, shingle)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(i, j - i), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([ta.mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64))],
                    names=["id", "n", "sum_a", "sum_b"])
    return run


def _key_rows(shingle: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, part in ta.slices(ta.from_arrow(batch.column(1))):
                keys = [part_keys(s, percent) for s in shingle_sets(part, shingle)]
                row = np.repeat(np.arange(i, j), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)),
                                                  pa.array(np.concatenate(keys).view(np.int64))], names=["id", "key"])
    return run


def _shingle_rows(shingle: int, share: float):
    below = np.uint64(min(int(share * 2 ** 64), 2 ** 64 - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, part in ta.slices(ta.from_arrow(batch.column(1))):
                sets = [s[:np.searchsorted(s, below)] for s in shingle_sets(part, shingle)]
                row = np.repeat(np.arange(i, j), [len(s) for s in sets])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)),
                                                  pa.array(np.concatenate(sets).view(np.int64))], names=["id", "token"])
    return run


def linkable(texts: DataFrame, sizes: DataFrame, shingle: int, percent: int, share: float) -> DataFrame:
    """id and n of the sets that shingles of their own do not keep from linking.

    Linked sets have ``percent`` of the shingles of each in common, so a set with
    more shingles that no other one holds has no links. Counting only a
    ``share`` of all shingles, picked by hash, can keep more sets but loses none.
    """
    kind = texts.schema["id"].dataType.simpleString()
    alone = (texts.mapInArrow(_shingle_rows(shingle, share), f"id {kind}, token bigint")
             .groupBy("token").agg(F.min("id").alias("id"), F.max("id").alias("last")).where("id = last")
             .groupBy("id").agg(F.count("*").alias("alone")))
    return (sizes.join(alone, "id", "left")
            .where(100 * (F.col("n") - F.coalesce("alone", F.lit(0))) >= percent * F.col("n")).select("id", "n"))


def linkable_texts(texts: DataFrame, classes: DataFrame, shingle: int = SHINGLE, percent: int = SIMILAR) -> DataFrame:
    """The texts, one per class of equal sets, that may link with another one.

    ``classes`` has id, n and class_id. A first look at few shingles settles most
    texts; a second one counts all shingles of those that are left.
    """
    spark = texts.sparkSession
    root = scratch_dir(spark, "linkable")
    copies = classes.where("class_id is null or id <> class_id").select("id")
    texts = texts.where("id is not null").join(small_side(copies, MOST_BROADCAST_ROWS), "id", "left_anti")
    sizes = classes.where("id = class_id").select("id", "n").distinct()
    for look, share in enumerate((FIRST_LOOK * (100 - percent) / 100, 1)):
        linkable(texts, sizes, shingle, percent, share).write.parquet(f"{root}/sizes-{look}")
        sizes = spark.read.parquet(f"{root}/sizes-{look}")
        texts.join(small_side(sizes.select("id"), MOST_BROADCAST_ROWS), "id", "left_semi").write.parquet(
            f"{root}/texts-{look}")
        texts = spark.read.parquet(f"{root}/texts-{look}")
    return texts


def group_edges(texts: DataFrame, shingle: int = SHINGLE, percent: int = SIMILAR) -> DataFrame:
    """Pairs (a, b) that chain together all ``texts`` (id and text) with a part key in common.

    Keys that a one percent sample of the documents shows to be very frequent
    are chained in ``SALTS`` separate pieces first.
    """
    spark = texts.sparkSession
    root = scratch_dir(spark, "group-edges")
    kind = texts.schema["id"].dataType.simpleString()
    keys_of = lambda some: some.mapInArrow(_key_rows(shingle, percent), f"id {kind}, key bigint")
    (keys_of(texts.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLE)) == 0)).groupBy("key").count()
     .where(F.col("count") >= HOT_IN_SAMPLE).select("key", F.lit(1).alias("hot")).write.parquet(f"{root}/hot"))
    hot = spark.read.parquet(f"{root}/hot")
    keyed = (keys_of(texts)
             .join(small_side(hot, MOST_BROADCAST_ROWS), "key", "left")
             .withColumn("salt", F.when(F.col("hot") == 1, F.pmod(F.xxhash64("id"), F.lit(SALTS))).otherwise(0)))
    first = F.first("id").over(Window.partitionBy("key", "salt").orderBy("id"))
    previous = F.lag("id").over(Window.partitionBy("key", "salt").orderBy("id"))
    (keyed.select("id", "key", "hot", "salt", previous.alias("previous"), first.alias("first"))
     .where("previous is not null or hot = 1").write.parquet(f"{root}/chains"))
    chains = spark.read.parquet(f"{root}/chains")
    across = chains.where("hot = 1").select("key", F.col("first").alias("a")).distinct().withColumn(
        "b", F.lag("a").over(Window.partitionBy("key").orderBy("a")))
    return (chains.where("previous is not null").select(F.col("id").alias("a"), F.col("previous").alias("b"))
            .unionByName(across.where("b is not null").select("a", "b")).distinct())


def _differences(shingle: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, ROWS_AT_ONCE) for whole in batches for k in range(0, whole.num_rows, ROWS_AT_ONCE)):
            mine = shingle_sets(ta.from_arrow(batch.column(2)), shingle)
            leaders = shingle_sets(ta.from_arrow(batch.column(3)), shingle)
            added = [np.setdiff1d(m, s, assume_unique=True) for m, s in zip(mine, leaders)]
            removed = [np.setdiff1d(s, m, assume_unique=True) for m, s in zip(mine, leaders)]
            linked = [similar(len(m) - len(a), len(s) + len(a), percent) for m, s, a in zip(mine, leaders, added)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(m) for m in mine], pa.int64()), pa.array(linked),
                 pa.array([a.view(np.int64) for a in added], pa.list_(pa.int64())),
                 pa.array([r.view(np.int64) for r in removed], pa.list_(pa.int64()))],
                names=["id", "leader", "n", "linked", "added", "removed"])
    return run


def follow_next_leaders(members: DataFrame, percent: int) -> DataFrame:
    """leader, id and ball of group members: the member that each one links to, or itself.

    ``members`` has leader, id, n and the shingles ``added`` to and ``removed``
    from the leader's. The smallest open id of every group leads the next turn.
    Turns end when one settles less than ``FAIR_PART`` of the open members;
    whoever is left follows nobody.
    """
    root = scratch_dir(members.sparkSession, "next-leaders")
    members.write.parquet(f"{root}/open-0")
    members = open_ = members.sparkSession.read.parquet(f"{root}/open-0")
    settled, left, turn = None, open_.count(), 0
    while left:
        first = open_.groupBy("leader").agg(F.min_by(F.struct("id", "n", "added", "removed"), "id").alias("next"))
        # Sets that differ from the leader in A and B differ from each other where A and B differ.
        common = F.size(F.array_intersect("added", "next.added")) + F.size(F.array_intersect("removed", "next.removed"))
        differ = (F.size("added") + F.size("removed") + F.size("next.added") + F.size("next.removed") - 2 * common)
        total = F.col("n") + F.col("next.n")
        near = 100 * (total - differ) >= percent * (total + differ)
        turn += 1
        (open_.join(first, "leader").select("leader", "id", F.when(near, F.col("next.id")).alias("ball"))
         .write.parquet(f"{root}/turn-{turn}"))
        done = members.sparkSession.read.parquet(f"{root}/turn-{turn}")
        now = done.where("ball is not null")
        settled = now if settled is None else settled.unionByName(now)
        open_ = members.join(done.where("ball is null").select("leader", "id"), ["leader", "id"], "left_semi")
        still = open_.count()
        if left - still < FAIR_PART * left:
            break
        left = still
    rest = open_.select("leader", "id", F.col("id").alias("ball"))
    return rest if settled is None else settled.unionByName(rest)


def links(docs: DataFrame, groups: DataFrame, shingle: int = SHINGLE, percent: int = SIMILAR) -> DataFrame:
    """Pairs (a, b) of group members that connect everything the threshold connects.

    ``docs`` has id and text, ``groups`` node and component for the members of
    groups of two or more.
    """
    spark = docs.sparkSession
    root = scratch_dir(spark, "group-matrix")
    kind = docs.schema["id"].dataType.simpleString()
    members = (docs.join(small_side(groups.withColumnRenamed("node", "id"), MOST_BROADCAST_ROWS), "id")
               .select("id", F.col("component").alias("leader"), "text"))
    members.write.parquet(f"{root}/members")
    members = spark.read.parquet(f"{root}/members")
    leaders = (members.where("id = leader").select("leader", F.col("text").alias("leader_text"))
               .dropDuplicates(["leader"]))
    (members.where("id <> leader").join(leaders, "leader").select("id", "leader", "text", "leader_text")
     .mapInArrow(_differences(shingle, percent), f"id {kind}, leader {kind}, n bigint, linked boolean, "
                                                 "added array<bigint>, removed array<bigint>")
     .write.parquet(f"{root}/differences"))
    matrix = spark.read.parquet(f"{root}/differences")
    found = matrix.where("linked").select(F.col("id").alias("a"), F.col("leader").alias("b"))
    if matrix.where("not linked").isEmpty():
        return found
    led = follow_next_leaders(matrix.where("not linked").drop("linked"), percent)
    found = found.unionByName(led.where("id <> ball").select(F.col("id").alias("a"), F.col("ball").alias("b")))

    # A shingle counts as added (1) or removed (-1): both kinds tell members apart. Those who follow one leader are
    # connected already, so only differences that followers of several leaders share can connect more.
    one_kind = lambda name, sign: F.transform(name, lambda t: F.struct(t.alias("token"), F.lit(sign).alias("sign")))
    matrix = matrix.join(led, ["leader", "id"], "left").withColumn("ball", F.coalesce("ball", "leader"))
    rows = matrix.select("leader", "id", "ball", F.explode(F.concat(
        one_kind("added", 1), one_kind("removed", -1))).alias("d")).select("leader", "id", "ball", "d.*")
    held = (rows.groupBy("leader", "token", "sign")
            .agg(F.count("*").alias("held"), F.min("ball").alias("low"), F.max("ball").alias("high"))
            .where("low <> high").drop("low", "high"))
    shared = rows.join(held, ["leader", "token", "sign"])
    size = F.size("added") + F.size("removed")
    # Of its differences in order of rarity, a member needs only the first few: any partner shares one of them.
    least_linked = F.ceil(size * F.lit((percent / (100 + percent))))
    least_open = F.greatest(F.lit(1), size - F.floor(F.col("n") * F.lit((100 - percent) / percent)) - 1)
    per_member = shared.groupBy("leader", "id").agg(
        F.array_sort(F.collect_list(F.struct("held", "token", "sign"))).alias("common"),
        F.count_if(F.col("sign") == 1).alias("added_shared"))
    member = (matrix.join(per_member, ["leader", "id"])
              .withColumn("alone", size - F.size("common"))
              .withColumn("may_open", ~F.col("linked") & (
                  100 * (F.col("n") - (F.size("added") - F.col("added_shared"))) >= percent * F.col("n")))
              .withColumn("as_partner", size - F.greatest(least_linked, least_open) + 1 - F.col("alone"))
              .withColumn("as_opener", size - least_open + 1 - F.col("alone")).withColumn("size", size)
              .drop("added", "removed"))
    member.write.parquet(f"{root}/members-by-rarity")
    member = spark.read.parquet(f"{root}/members-by-rarity")

    def prefix(length: str, side: str) -> DataFrame:
        first = F.slice("common", F.lit(1), F.greatest(F.col(length), F.lit(0)).cast("int"))
        return member.select("leader", "id", "ball", "may_open", "n", "alone", "size", F.posexplode(first)).select(
            "leader", "col.token", "col.sign", "may_open", F.col("id").alias(side), F.col("n").alias(f"n_{side}"),
            F.col("ball").alias(f"ball_{side}"), F.col("size").alias(f"size_{side}"),
            (F.col("size") - F.col("alone") - F.col("pos")).alias(f"left_{side}"))

    # Where two members first agree bounds how many differences they can share; linked ones must share enough.
    total = F.col("n_a") + F.col("n_b")
    allowed = F.floor(total * F.lit(100 - percent) / F.lit(100 + percent))
    enough = 2 * F.least("left_a", "left_b") >= F.col("size_a") + F.col("size_b") - allowed
    pairs = (prefix("as_opener", "a").where("may_open").drop("may_open")
             .join(prefix("as_partner", "b").drop("may_open"), ["leader", "token", "sign"])
             .where((F.col("ball_a") != F.col("ball_b")) & enough)
             .select("leader", "a", "b").distinct())
    sides = [matrix.select("leader", F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("added").alias(f"add_{x}"),
                           F.col("removed").alias(f"rem_{x}")) for x in "ab"]
    # Sets that differ from the leader in A and B differ from each other where A and B differ.
    both = F.size(F.array_intersect("add_a", "add_b")) + F.size(F.array_intersect("rem_a", "rem_b"))
    differ = F.size("add_a") + F.size("rem_a") + F.size("add_b") + F.size("rem_b") - 2 * both
    opened = (pairs.join(sides[0], ["leader", "a"]).join(sides[1], ["leader", "b"])
              .where(100 * (total - differ) >= percent * (total + differ)).select("a", "b"))
    return found.unionByName(opened)


def near_duplicate_components(docs: DataFrame, shingle: int = SHINGLE, percent: int = SIMILAR, id_col: str = "doc_id",
                              text_col: str = "text") -> DataFrame:
    """``id_col``, n_shingles and component_id for every row of ``docs``.

    component_id is the smallest id that links reach. Texts without words and
    NULL texts have no shingles and stay alone. Rows that repeat an id with the
    same text are one document; every row is returned.
    """
    spark = docs.sparkSession
    ta.use_small_batches(spark)
    root = scratch_dir(spark, "shingle-sets")
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    (texts.mapInArrow(_set_rows(shingle), f"id {kind}, n bigint, sum_a bigint, sum_b bigint")
     .write.parquet(f"{root}/sets"))
    sets = spark.read.parquet(f"{root}/sets")
    leaders = sets.where("n > 0").groupBy("sum_a", "sum_b", "n").agg(F.min("id").alias("class_id"))
    sets.join(leaders, ["sum_a", "sum_b", "n"], "left").select("id", "n", "class_id").write.parquet(f"{root}/classes")
    classes = spark.read.parquet(f"{root}/classes")
    texts = linkable_texts(texts, classes, shingle, percent)
    groups = connected_components(group_edges(texts, shingle, percent))
    joined = connected_components(links(texts, groups, shingle, percent))
    return (classes
            .join(joined.withColumnRenamed("node", "class_id"), "class_id", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "class_id", "id").alias("component_id")))


def document_links_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size and component of every document's shingle set at a similarity of 0.9 on three words."""
    return near_duplicate_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies (five words, similarity 0.8), with all its columns.

    The smallest id of a group stays, once if it repeats. Documents without
    words have no copies and stay, as do those without an id.
    """
    named = docs.where("doc_id is not null")
    found = near_duplicate_components(named, shingle=5, percent=80)
    return (named.dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))
            .join(found.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti")
            .select(docs.columns))
