"""Removal of repeated byte passages with a family of suffix indexes.

A passage counts as repeated if ``LENGTH`` bytes or more also start earlier,
in a document with a smaller id or further up in the same one. Suffixes are
indexed where they start at an anchor: of all the positions in a stretch, the
one whose next ``GRAM`` bytes have the smallest hash. Equal passages of
``LENGTH`` bytes hold the same anchors, so anchors see every repeat with a few
percent of the suffixes.

Documents come in batches by id. A batch's suffixes are sorted by what they
start with and scanned against every level of the index, then form a level of
their own; before the next batch, levels of equal size are merged, so n batches
leave about log n levels and each suffix is rewritten as often. Where suffixes
start alike, the ``LENGTH``-byte strings around them are compared by hash and
the earliest start of each is found, which settles every byte exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import text_arrays as ta
from tablewright.operators.joins import small_side
from tablewright.plans.workspace import scratch_dir

LENGTH = 100
GRAM = 32
BATCHES = 2
MOST_SEEN = 1_000_000
MOST_BROADCAST_ROWS = 2_000_000


def rolling(texts: ta.Texts, n: int) -> np.ndarray:
    """Hash of the ``n`` bytes from every position (meaningless in the last ``n - 1`` of a text)."""
    size = len(texts.data)
    if size < n:
        return np.zeros(size, np.uint64)
    starts = np.arange(size - n + 1)
    return np.concatenate((ta.hash_spans(texts, starts, starts + n), np.zeros(n - 1, np.uint64)))


def anchors(texts: ta.Texts, length: int = LENGTH, gram: int = GRAM
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Position and hash of every anchor, and the first and last start of the strings it stands for.

    The anchor of a ``length``-byte string is where the lowest hash of
    ``gram`` bytes in it begins, the leftmost one of equals. It depends on the
    string's own bytes alone, and strings with the same anchor stand in a row.
    """
    size, width = len(texts.data), length - gram + 1
    if size < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.int64),) * 2
    hashes = rolling(texts, gram)
    place = np.uint64((1 << 31) - 1)  # the low bits carry the position, so the lowest value tells where it stands
    low, reach = (hashes & ~place) | np.arange(size, dtype=np.uint64), 1
    while 2 * reach <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
    if reach < width:
        low = np.minimum(low[:reach - width], low[width - reach:])
    inside = np.zeros(size + 1, np.int64)
    long = np.flatnonzero(texts.sizes >= length)
    np.add.at(inside, texts.offsets[long], 1)
    np.subtract.at(inside, texts.offsets[long + 1] - length + 1, 1)
    starts = np.flatnonzero(np.cumsum(inside[:-1])[:len(low)] > 0)
    at = (low[starts] & place).astype(np.int64)
    change = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.concatenate((change[1:], [len(at)])) - 1 if len(at) else change
    at = at[change]
    return at, hashes[at], starts[change], starts[last]


class SuffixIndex:
    """Levels of indexed suffixes (key, id), each a table sorted by key, with sizes counted in batches."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.root = spark, scratch_dir(spark, "suffix-index")
        self.levels: list[tuple[int, DataFrame]] = []
        self.written = 0

    def _store(self, suffixes: DataFrame) -> DataFrame:
        self.written += 1
        path = f"{self.root}/table-{self.written}"
        suffixes.write.parquet(path)
        return self.spark.read.parquet(path)

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Index a batch; returns the suffixes (key, id) of the index that start like one of the batch, or the reverse."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (n, a), (m, b) = self.levels.pop(), self.levels.pop()
            self.levels.append((n + m, self._store(a.unionByName(b).repartition("key").sortWithinPartitions("key"))))
        batch = self._store(suffixes)
        everything = batch.withColumn("new", F.lit(1))
        for _, level in self.levels:
            everything = everything.unionByName(level.withColumn("new", F.lit(0)))
        counts = everything.groupBy("key").agg(F.count("*").alias("held"), F.max("new").alias("new"))
        repeated = counts.where("held > 1 and new = 1").select("key")
        found = self._store(everything.select("key", "id").join(repeated, "key", "left_semi"))
        self.levels.append((1, batch))
        return found


def _suffixes(length: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, part in ta.slices(ta.from_arrow(batch.column(1))):
                at, keys, _, _ = anchors(part, length, gram)
                owner = np.searchsorted(part.offsets, at, "right") - 1
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column(0).take(pa.array(owner + i))],
                                                 names=["key", "id"])
    return run


def _surroundings(length: int, gram: int):
    """For each repeated anchor, the bytes of all strings of ``length`` that it stands for.

    The bytes are NULL where the same ones stand earlier in what the task has
    read: those strings are repeats for certain, and the earlier copy speaks for
    them. A passage that is everywhere is thus compared about once per task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earliest: dict[int, tuple] = {}
        for batch in batches:
            lists = batch.column(2)
            for i, j, part in ta.slices(ta.from_arrow(batch.column(1))):
                at, keys, low, last = anchors(part, length, gram)
                owner = np.searchsorted(part.offsets, at, "right") - 1
                bounds = np.searchsorted(owner, np.arange(len(part) + 1))
                wanted = np.zeros(len(at), bool)
                for k in range(len(part)):
                    mine = slice(bounds[k], bounds[k + 1])
                    wanted[mine] = np.isin(keys[mine], lists[i + k].values.to_numpy().view(np.uint64))
                low, high = low[wanted], last[wanted] + length
                ids = batch.column(0).take(pa.array(owner[wanted] + i))
                starts = low - part.offsets[owner[wanted]]
                codes = ta.mix(ta.hash_spans(part, low, high) ^ ta.mix(keys[wanted]))
                raw = part.data.tobytes()
                strings = []
                for code, place, a, b in zip(codes.tolist(), zip(ids.to_pylist(), starts.tolist()), low, high):
                    known = earliest.get(code)
                    if known is not None and known < place:
                        strings.append(None)
                        continue
                    earliest[code] = place
                    strings.append(raw[a:b])
                if len(earliest) > MOST_SEEN:
                    earliest.clear()  # later copies are compared once more, with the same result
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[wanted].view(np.int64)), ids, pa.array(starts), pa.array(high - low),
                     pa.array(strings, pa.binary())], names=["key", "id", "low", "size", "bytes"])
    return run


def _repeats(length: int):
    """Runs of string starts that are repeats, from surroundings sorted by key, id and place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, seen = None, np.zeros(0, np.uint64)
        for batch in batches:
            known = batch.filter(batch.column(4).is_null())
            yield pa.RecordBatch.from_arrays(
                [known.column(1), known.column(2), pc.add(known.column(2), known.column(3))], names=["id", "begin", "end"])
            batch = batch.filter(batch.column(4).is_valid())
            keys = batch.column(0).to_numpy()
            texts = ta.from_arrow(batch.column(4).cast(pa.large_binary()).view(pa.large_string()))
            starts_per = texts.sizes - length + 1
            row = np.repeat(np.arange(len(keys)), starts_per)
            step = np.arange(len(row)) - np.repeat(np.cumsum(starts_per) - starts_per, starts_per)
            at = texts.offsets[row] + step
            # A string is only compared with those of the same anchor, so the key is part of its hash.
            code = ta.mix(ta.hash_spans(texts, at, at + length) ^ ta.mix(keys.view(np.uint64))[row])
            order = np.argsort(code, kind="stable")
            again = np.zeros(len(code), bool)
            again[order[1:]] = code[order[1:]] == code[order[:-1]]
            if len(keys) and last_key == keys[0] and len(seen):
                again |= np.isin(code, seen)
            if len(keys):
                tail = np.unique(code[keys[row] == keys[-1]])
                seen = np.union1d(seen, tail) if last_key == keys[-1] else tail
                last_key = keys[-1]
            hit = np.flatnonzero(again)
            new_run = np.ones(len(hit), bool)
            new_run[1:] = (np.diff(hit) != 1) | (row[hit[1:]] != row[hit[:-1]])
            first = hit[new_run]
            final = hit[np.concatenate((new_run[1:], [True]))] if len(hit) else hit
            low = batch.column(2).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).take(pa.array(row[first])), pa.array(low[row[first]] + step[first]),
                 pa.array(low[row[final]] + step[final] + length)], names=["id", "begin", "end"])
    return run


def repeated_passages(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, batches: int = BATCHES) -> DataFrame:
    """id and cuts (array of begin and end bytes, in order, they may overlap) of documents with repeated passages.

    ``docs`` has id and text. Rows that repeat an id with the same text are
    read as one document.
    """
    spark = docs.sparkSession
    kind = docs.schema["id"].dataType.simpleString()
    index = SuffixIndex(spark)
    bounds = docs.agg(F.percentile_approx("id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    edges = [None, *sorted(set(bounds)), None]
    found = None
    for low, high in zip(edges[:-1], edges[1:]):
        inside = F.lit(True) if low is None else F.col("id") > low
        inside = inside if high is None else inside & (F.col("id") <= high)
        part = index.add(docs.where(inside).select("id", "text").mapInArrow(_suffixes(length, gram),
                                                                            f"key bigint, id {kind}"))
        found = part if found is None else found.unionByName(part)
    wanted = found.groupBy("id").agg(F.collect_set("key").alias("keys"))
    root = scratch_dir(spark, "repeated-passages")
    wanted.write.parquet(f"{root}/wanted")
    wanted = spark.read.parquet(f"{root}/wanted")
    around = (docs.join(small_side(wanted.select("id"), MOST_BROADCAST_ROWS), "id", "left_semi").join(wanted, "id")
              .select("id", "text", "keys").mapInArrow(
                  _surroundings(length, gram), f"key bigint, id {kind}, low bigint, size bigint, bytes binary"))
    task = F.when(F.col("bytes").isNull(), F.xxhash64("id", "low")).otherwise(F.col("key"))
    runs = (around.repartition(task).sortWithinPartitions("key", "id", "low")
            .mapInArrow(_repeats(length), f"id {kind}, begin bigint, end bigint"))
    runs.groupBy("id").agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("cuts")).write.parquet(
        f"{root}/cuts")
    return spark.read.parquet(f"{root}/cuts")


def cut(text: str | None, cuts: list[dict] | None) -> tuple[bytes, int, int]:
    """What is left of a text without the given byte ranges, the bytes removed and the number of separate runs."""
    raw = (text or "").encode()
    kept, at, removed, n_runs = [], 0, 0, 0
    for c in cuts or []:
        begin, end = c["begin"], c["end"]
        if begin > at or not n_runs:
            kept.append(raw[at:begin])
            n_runs += 1
            removed += end - begin
        else:
            removed += max(0, end - at)
        at = max(at, end)
    kept.append(raw[at:])
    return b"".join(kept), removed, n_runs


def _with_cuts(docs: DataFrame, length: int, batches: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """``docs`` with a column _cuts: the rows with repeated passages, and the others.

    Equal texts are searched once, and all but the first are cut whole.
    """
    spark = docs.sparkSession
    ta.use_small_batches(spark)
    path = f"{scratch_dir(spark, 'equal-texts')}/first"
    body = F.col(text_col)
    key = [F.xxhash64(body).alias("_h"), F.xxhash64(F.lit(1), body).alias("_g"), F.octet_length(body).alias("_n")]
    (docs.where(body.isNotNull()).select(F.col(id_col).alias("_i"), *key)
     .groupBy("_h", "_g", "_n", "_i").agg(F.count("*").alias("_rows")).groupBy("_h", "_g", "_n")
     .agg(F.min(F.when(F.col("_i").isNotNull(), F.struct("_i", "_rows"))).alias("_least"), F.sum("_rows").alias("_copies"))
     .where("_copies > 1").select("_h", "_g", "_n", F.col("_least._i").alias("_first"), "_least._rows")
     .write.parquet(path))
    copied = small_side(spark.read.parquet(path), MOST_BROADCAST_ROWS)
    marked = docs.select("*", *key).join(copied, ["_h", "_g", "_n"], "left").withColumn(
        "_copy", F.coalesce(F.col(id_col) > F.col("_first"), F.lit(False)))
    single = marked.where(~F.col("_copy"))
    if not spark.read.parquet(path).where("_rows > 1").isEmpty():
        # Rows that repeat an id with its text are one document; only those are shuffled.
        once = F.coalesce(F.col("_rows"), F.lit(1)) == 1
        single = single.where(once).unionByName(single.where(~once).dropDuplicates([id_col, "_h", "_g", "_n"]))
    single = single.select(F.col(id_col).alias("id"), body.alias("text"))
    passages = repeated_passages(single, length, batches=batches).select(F.col("id").alias("_id"), F.col("cuts").alias("_passages"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("begin"), F.col("_n").cast("long").alias("end")))
    # Only ids are sent to every task; of the texts, only those that lose a passage are shuffled to their cuts.
    ids = small_side(passages.select(F.col("_id").alias("_some")), MOST_BROADCAST_ROWS)
    same = F.col(id_col) == F.col("_some")
    searched = marked.where(~F.col("_copy"))
    cut_whole = F.when(F.col("_copy") & (F.col("_n") >= length), whole)
    kept = [*docs.columns, "_cuts"]
    return (searched.join(ids, same, "left_semi").join(passages, F.col(id_col) == F.col("_id"))
            .withColumn("_cuts", F.col("_passages")).select(kept),
            marked.join(ids, same & ~F.col("_copy"), "left_anti").withColumn("_cuts", cut_whole).select(kept))


def remove_repeats(docs: DataFrame, length: int = LENGTH, batches: int = BATCHES, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id_col``, n_bytes, n_removed, n_spans and kept_sha256 for every row of ``docs``.

    NULL texts are empty. Texts shorter than ``length`` bytes lose nothing.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(len((t or "").encode()), *cut(t, c))
                    for t, c in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([d[0] for d in done], pa.int64()), pa.array([d[2] for d in done], pa.int64()),
                 pa.array([d[3] for d in done], pa.int64()), pa.array([sha256(d[1]).hexdigest() for d in done], pa.string())],
                names=[id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    cut_up, rest = _with_cuts(docs.select(id_col, text_col), length, batches, id_col, text_col)
    return cut_up.unionByName(rest).mapInArrow(
        run, f"`{id_col}` {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def document_repeats_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes that every document loses when repeats of 100 bytes or more are removed."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without repeated passages, with all their columns; n_chars follows the new text.

    Cuts are widened to whole characters. A document that loses all but white
    space is dropped; one that loses nothing stays as it is.
    """
    @F.arrow_udf("string")
    def shorten(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        return pa.array([cut(t, c)[0].decode("utf-8", "ignore") for t, c in zip(texts.to_pylist(), cuts.to_pylist())],
                        pa.string())

    cut_up, rest = _with_cuts(docs, LENGTH, BATCHES, "doc_id", "text")
    shorter = cut_up.withColumn("text", shorten("text", "_cuts")).where(F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return shorter.select(docs.columns).unionByName(rest.where("_cuts is null").select(docs.columns))
