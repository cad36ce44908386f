"""Finding benchmark questions in documents, also with other numbers, names or units.

Texts are reduced to templates: words with digits become a number slot,
capitalised words a name slot (a run of them one slot), and unit words after a
number a unit slot. Windows of eight template words are hashed and joined with
those of the benchmark. Matches with about the same shift between document and
item are one copy, also where words were put in or left out; a copy counts if it
covers at least half of the item's windows and either holds as many word for word
or has consistent slots, that is, a value that the item repeats is repeated at the
same places in the document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.joins import small_side

WINDOW = 8
LEAST_PLAIN_WORDS = 5
LEAST_COVER = 0.5
SHORTEST_ITEM = 4
MOST_BROADCAST_WINDOWS = 1_000_000
UNITS = ("mm cm m km in ft mi mg g kg t oz lb ml l s sec min h hr hrs hours minutes seconds days weeks months years "
         "percent usd eur gbp dollars euros pounds cents metres meters kilometres kilometers miles feet inches grams "
         "kilograms litres liters degrees watts volts").split()
NUMBER, NAME, UNIT = "0", "¤", "°"
MARKS = f"'{NUMBER}', '{NAME}', '{UNIT}'"
MARK_HASHES = f"xxhash64('{NUMBER}'), xxhash64('{NAME}'), xxhash64('{UNIT}')"


def plain(text: Column) -> Column:
    """The text in small letters without punctuation; words that had a capital follow a name mark, runs of them as one word."""
    bare = F.regexp_replace(text, rf"[.,;:!?()\[\]\"'{NAME}{UNIT}]+", "")
    marked = F.regexp_replace(bare, r"(?<!\S)\p{Lu}(?=\p{Ll})", f"{NAME}$0")
    joined = F.regexp_replace(marked, rf"({NAME}\S+)\s+(?={NAME})", "$1")
    return F.trim(F.regexp_replace(F.lower(joined), r"\s+", " "))


def spellings(text: Column) -> Column:
    """The text as it is, with small or capital letters at all sentence starts, and all in small letters.

    Documents may write an item in any of these ways.
    """
    words = F.split(text, r"\s+")

    def starts(change: Callable[[Column], Column]) -> Column:
        return F.array_join(F.transform(words, lambda w, i: F.when(
            (i == 0) | F.get(words, i - 1).rlike("[.!?]$"), change(w)).otherwise(w)), " ")

    return F.array_distinct(F.array(F.array_join(words, " "), starts(F.lower), starts(F.initcap),
                                    F.lower(F.array_join(words, " "))))


def template(cleaned: Column) -> Column:
    """``plain`` text with every slot reduced to its mark; words keep their places."""
    slots = F.regexp_replace(F.regexp_replace(cleaned, r"\d[^ ]*", NUMBER), NAME + "[^ ]*", NAME)
    return F.regexp_replace(slots, rf"(?<=0 )(?:{'|'.join(UNITS)})(?= |$)", UNIT)


def runs(size: str, enough: str = "true") -> Column:
    """A hash of every run of ``size`` words of the text _t, NULL where not ``enough``."""
    # Binding the hashed words as w keeps them from being hashed again for every run.
    return F.expr(f"""element_at(transform(array(transform(split(_t, ' '), x -> xxhash64(x))), w ->
        if(size(w) < {size}, cast(array() as array<bigint>),
           transform(sequence(1, size(w) - {size} + 1), i -> if({enough}, xxhash64(slice(w, i, {size})), null)))), 1)""")


def windows(table: DataFrame, id_col: str, text_col: str, least_plain: int = 0) -> DataFrame:
    """_id, _at (place of the first word) and _hash of every window of ``WINDOW`` template words.

    With ``least_plain``, only windows with at least so many words that are no slots.
    """
    enough = f"size(filter(slice(w, i, {WINDOW}), x -> x not in ({MARK_HASHES}))) >= {least_plain}" if least_plain else "true"
    return (table.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("_id"), template(plain(F.col(text_col))).alias("_t"))
            .select("_id", F.posexplode(runs(str(WINDOW), enough)).alias("_at", "_hash")).where("_hash is not null"))


def neighbours(found: DataFrame) -> DataFrame:
    """doc_id, item_id, _group and _matches (_at in the item and _shift of every window found) of each copy of an item.

    ``found`` has doc_id, item_id, _item_at and _shift. Shifts less than a
    window apart belong to one copy in which words were put in or left out. A
    window found at several of them counts at the one with the most windows.
    All spellings of an item at one place have the same _group.
    """
    order = Window.partitionBy("doc_id", "item_id.item_id").orderBy("_shift")
    apart = F.coalesce(F.col("_shift") - F.lag("_shift").over(order) >= WINDOW, F.lit(False)).cast("int")
    return (found.groupBy("doc_id", "item_id", "_shift").agg(F.collect_set("_item_at").alias("_places"))
            .withColumn("_apart", apart).withColumn("_group", F.sum("_apart").over(order))
            .select("doc_id", "item_id", "_group", F.struct(F.size("_places"), "_shift").alias("_line"),
                    F.explode("_places").alias("_at"))
            .groupBy("doc_id", "item_id", "_group", "_at").agg(F.max("_line")["_shift"].alias("_shift"))
            .groupBy("doc_id", "item_id", "_group").agg(F.collect_list(F.struct("_at", "_shift")).alias("_matches")))


def paired_words() -> Column:
    """For each of _matches, its words in the item text _theirs and the document text _ours, with place and mark."""
    # Binding the split texts as x keeps them from being split again for every window.
    return F.expr(f"""element_at(transform(
        array(struct(split(_theirs, ' ') as theirs, split(_marks, ' ') as marks, split(_ours, ' ') as ours)),
        x -> transform(_matches, m -> transform(sequence(m._at, m._at + {WINDOW - 1}), i -> struct(
            i as place, get(x.marks, i) as mark, get(x.theirs, i) as theirs,
            get(x.ours, cast(i + m._shift as int)) as ours)))), 1)""")


def whole_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """Leaks of the items without a usable window, which must occur as a whole and word for word; None without such items."""
    texts = benchmark.where("item_id is not null").dropDuplicates(["item_id"])
    usable = windows(texts, "item_id", "text", LEAST_PLAIN_WORDS).select(F.col("_id").alias("item_id"))
    keys = (texts.join(usable, "item_id", "left_anti")
            .select("item_id", plain(F.lower("text")).alias("_t"), template(plain(F.col("text"))).alias("_marks"))
            .withColumn("_size", F.size(F.split("_t", " "))).where(F.col("_size") >= SHORTEST_ITEM)
            .select("item_id", "_size", F.element_at(runs("_size"), 1).alias("_hash"),
                    F.expr(f"size(filter(split(_marks, ' '), w -> w in ({MARKS})))").cast("long").alias("n_slots")))
    sizes = [r["_size"] for r in keys.select("_size").distinct().collect()]
    if not sizes:
        return None
    found = F.array(*[F.struct(F.lit(n).alias("_size"), runs(str(n)).alias("_hashes")) for n in sizes])
    return (docs.where("doc_id is not null").select("doc_id", plain(F.lower("text")).alias("_t"))
            .select("doc_id", F.explode(found).alias("_run"))
            .select("doc_id", "_run._size", F.explode("_run._hashes").alias("_hash"))
            .join(small_side(keys, MOST_BROADCAST_WINDOWS), ["_size", "_hash"])
            .select("doc_id", "item_id", F.lit(1.0).alias("cover"), "n_slots").distinct())


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_cover: float = LEAST_COVER) -> DataFrame:
    """doc_id, item_id, cover (share of the item's windows found) and n_slots for every leak.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. NULL ids and
    texts never match. Items of fewer than ``WINDOW`` words, or with hardly any
    words but slots, must occur word for word; those of fewer than
    ``SHORTEST_ITEM`` words could be any phrase and are left out. If an item leaks into a document several
    times, the best cover is given. Repeated rows count once.
    """
    spelled = (benchmark.where("item_id is not null").dropDuplicates(["item_id"])
               .select("item_id", F.explode(spellings(F.col("text"))).alias("text"))
               .select(F.struct("item_id", F.xxhash64("text").alias("spelling")).alias("item_id"), "text"))
    items = windows(spelled, "item_id", "text", LEAST_PLAIN_WORDS)
    items = items.select(F.col("_id").alias("item_id"), F.col("_at").alias("_item_at"), "_hash")
    totals = items.groupBy(F.col("item_id").alias("_item")).agg(F.count("*").alias("_windows"))
    found = (windows(docs, "doc_id", "text").join(small_side(items, MOST_BROADCAST_WINDOWS), "_hash")
             .select(F.col("_id").alias("doc_id"), "item_id", "_item_at", (F.col("_at") - F.col("_item_at")).alias("_shift")))
    aligned = (neighbours(found).join(small_side(totals), F.col("item_id") == F.col("_item"))
               .withColumn("cover", F.size("_matches") / F.col("_windows")).where(F.col("cover") >= least_cover))
    theirs = spelled.select(F.col("item_id").alias("_item"), plain(F.col("text")).alias("_theirs"))
    theirs = theirs.withColumn("_marks", template(F.col("_theirs")))
    words = (docs.select("doc_id", "text").join(aligned.drop("_item"), "doc_id")
             .join(small_side(theirs), F.col("item_id") == F.col("_item")).withColumn("_ours", plain(F.col("text")))
             .select("doc_id", "item_id", "_group", "cover", "_windows", paired_words().alias("_words")))
    same = F.size(F.expr("filter(_words, w -> forall(w, p -> p.ours = p.theirs))"))
    verbatim = (same / F.col("_windows") >= least_cover).alias("_verbatim")
    # Of a run of names the last one is compared: a sentence may begin with another word before the name.
    last = [F.substring_index(F.col(f"_slot.{side}"), NAME, -1).alias(f"_{side}") for side in ("theirs", "ours")]
    slots = words.select("doc_id", "item_id", "_group", "cover", verbatim, F.explode_outer(
        F.expr(f"filter(flatten(_words), w -> w.mark in ({MARKS}))")).alias("_slot"))
    values = (slots.select("doc_id", "item_id", "_group", "cover", "_verbatim", "_slot.place", *last)
              .groupBy("doc_id", "item_id", "_group", "cover", "_verbatim", "_theirs")
              .agg(F.size(F.collect_set("_ours")).alias("_values"), F.size(F.collect_set("place")).alias("_slots"))
              .groupBy("doc_id", "item_id", "_group", "cover", "_verbatim")
              .agg(F.max("_values").alias("_values"), F.sum("_slots").alias("n_slots")))
    # The spelling that fits best decides, as one that fits less may leave out the slots that do not agree.
    leaks = (values.withColumn("_agrees", F.expr("_verbatim or _values <= 1"))
             .groupBy("doc_id", F.col("item_id.item_id").alias("item_id"), "_group")
             .agg(F.max(F.struct("cover", "_agrees", "n_slots")).alias("_best"))
             .where("_best._agrees").select("doc_id", "item_id", "_best.cover", "_best.n_slots"))
    whole = whole_items(docs, benchmark)
    leaks = leaks if whole is None else leaks.unionByName(whole)
    return leaks.groupBy("doc_id", "item_id").agg(F.max("cover").alias("cover"), F.max("n_slots").alias("n_slots"))


def leaked_items_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                      spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
