"""Short codes for embeddings: every part of a vector is replaced by the number of a similar codebook entry.

Codebooks are fitted by Lloyd's method with two trees. The vectors of a block
are held in one balanced tree per part, with the box around every node, its sum
and its size; the entries of each codebook form a second tree. Both are
descended together: from the boxes follow the least and the greatest distance
between the points of one node and the entries of another, and a combination
that another one beats for every point of the node is dropped. Where one
entry is left, the whole node is assigned to it by its stored sum; where
several are left at a leaf, integer distances decide. Everything is exact, so
the result does not depend on how the rows are split into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.fixed_point import integer_vectors, matrix, of_usual_length
from tablewright.operators.joins import small_side
from tablewright.plans.workspace import scratch_dir

PARTS = 16
ENTRIES = 64
ROUNDS = 2
BLOCK_ROWS = 4096
LEAF_ROWS = 16


@dataclass
class Tree:
    """Balanced trees, one per part, over points in ``order``; ``low`` and ``high`` hold the boxes of each level."""

    order: np.ndarray  # parts x places
    low: list[np.ndarray]  # from the root to the leaves: parts x nodes x width
    high: list[np.ndarray]


def build_tree(points: np.ndarray, leaf: int) -> Tree:
    """Trees over ``points`` (parts x count x width); the count is ``leaf`` times a power of two."""
    parts, count, width = points.shape
    order = np.broadcast_to(np.arange(count), (parts, count)).reshape(parts, 1, count)
    low, high = [], []
    while True:
        nodes = order.shape[1]
        held = np.take_along_axis(points, order.reshape(parts, count, 1), 1).reshape(parts, nodes, -1, width)
        low.append(held.min(axis=2))
        high.append(held.max(axis=2))
        if order.shape[2] <= leaf:
            return Tree(order.reshape(parts, count), low, high)
        widest = (high[-1] - low[-1]).argmax(axis=2)
        along = np.take_along_axis(held, widest[:, :, None, None], 3)[..., 0]
        half = order.shape[2] // 2
        halves = np.argpartition(along, half, axis=2)
        order = np.take_along_axis(order, halves, 2).reshape(parts, 2 * nodes, half)


def _padded(count: int, leaf: int) -> int:
    size = leaf
    while size < count:
        size *= 2
    return size


def _runs(group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values begins, and the run of every value."""
    first = np.concatenate(([True], group[1:] != group[:-1])) if len(group) else np.zeros(0, bool)
    return np.flatnonzero(first), np.cumsum(first) - 1


def nearest(points: np.ndarray, books: list[np.ndarray], leaf: int = LEAF_ROWS
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of every point, and the number and sum of the points of each entry.

    ``points`` is parts x count x width, ``books`` has the entries of each part
    (as many in all). Equal distances go to the lower index.
    """
    parts, count, width = points.shape
    entries = len(books[0])
    spare = _padded(count, leaf) - count
    padded = np.concatenate((points, np.repeat(points[:, -1:], spare, axis=1)), axis=1)
    tree = build_tree(padded, leaf)
    # Of equal entries only the first can be nearest, so the others give way to copies of it.
    distinct = [np.unique(b, axis=0, return_index=True, return_inverse=True)[1:] for b in books]
    first = np.stack([index[inverse.ravel()] for index, inverse in distinct])
    size = _padded(entries, 1)
    name = np.concatenate((first, np.repeat(first[:, -1:], size - entries, axis=1)), axis=1)
    book = np.stack(books)
    entry_tree = build_tree(np.take_along_axis(book, name[:, :, None], 1), 1)
    name = np.take_along_axis(name, entry_tree.order, 1)

    real = tree.order < count
    held = np.take_along_axis(padded, tree.order[:, :, None], 1)
    codes = np.zeros(real.shape, np.int64)
    numbers, sums = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
    node_sums = (held * real[:, :, None]).reshape(parts, -1, leaf, width).sum(axis=2)
    node_sizes = real.reshape(parts, -1, leaf).sum(axis=2)
    cached = [(node_sums, node_sizes)]
    while cached[0][1].shape[1] > 1:
        cached.insert(0, tuple(c[:, ::2] + c[:, 1::2] for c in cached[0]))

    part, node, other = np.arange(parts), np.zeros(parts, np.int64), np.zeros(parts, np.int64)
    depth, entry_depth = 0, 0
    last, entry_last = len(tree.low) - 1, len(entry_tree.low) - 1
    while len(part):
        a_low, a_high = tree.low[depth][part, node], tree.high[depth][part, node]
        b_low, b_high = entry_tree.low[entry_depth][part, other], entry_tree.high[entry_depth][part, other]
        least = (np.maximum(0, np.maximum(a_low - b_high, b_low - a_high)) ** 2).sum(axis=1)
        most = (np.maximum(a_high - b_low, b_high - a_low) ** 2).sum(axis=1)
        starts, run = _runs(part * (1 << 40) + node)
        kept = least <= np.minimum.reduceat(most, starts)[run]
        if entry_depth == entry_last:
            # Single entries also go if the most promising one is nearer wherever in the box a point may lie.
            promising = np.flatnonzero(most == np.minimum.reduceat(most, starts)[run])
            rival = b_low[promising[np.searchsorted(run[promising], run)]]
            towards = b_low - rival
            kept &= (np.where(towards > 0, a_high, a_low) * towards * 2 + rival ** 2 - b_low ** 2).sum(axis=1) >= 0
        part, node, other = part[kept], node[kept], other[kept]
        if entry_depth == entry_last:
            entry = name[part, other]
            starts, run = _runs(part * (1 << 40) + node)
            # Copies of one entry count as one.
            same = (np.minimum.reduceat(entry, starts) == np.maximum.reduceat(entry, starts))
            p, i, e = part[starts[same]], node[starts[same]], entry[starts[same]]
            np.add.at(numbers, (p, e), cached[depth][1][p, i])
            np.add.at(sums, (p, e), cached[depth][0][p, i])
            codes.reshape(parts, 1 << depth, -1)[p, i] = e[:, None]
            open_ = ~same[run]
            part, node, other = part[open_], node[open_], other[open_]
            if depth == last:
                break
        if entry_depth < entry_last:
            entry_depth += 1
            part, node, other = part.repeat(2), node.repeat(2), other.repeat(2) * 2
            other[1::2] += 1
        if depth < last:
            depth += 1
            part, other = np.concatenate((part, part)), np.concatenate((other, other))
            node = np.concatenate((2 * node, 2 * node + 1))
            order = np.lexsort((other, node, part))
            part, node, other = part[order], node[order], other[order]
    if len(part):
        entry = name[part, other]
        place = node[:, None] * leaf + np.arange(leaf)
        distance = sum((held[part[:, None], place, k] - book[part, entry, k][:, None]) ** 2 for k in range(width))
        starts, run = _runs(part * (1 << 40) + node)
        best = distance == np.minimum.reduceat(distance, starts, axis=0)[run]
        chosen = np.minimum.reduceat(np.where(best, entry[:, None], entries), starts, axis=0)
        p, place = np.broadcast_to(part[starts][:, None], chosen.shape), place[starts]
        codes[p, place] = chosen
        mine = real[p, place]
        np.add.at(numbers, (p[mine], chosen[mine]), 1)
        np.add.at(sums, (p[mine], chosen[mine]), held[p[mine], place[mine]])
    out = np.zeros_like(codes)
    np.put_along_axis(out, tree.order, codes, 1)
    return out[:, :count], numbers, sums


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a task in blocks of up to ``BLOCK_ROWS``, so that trees are worth building."""
    waiting, rows = [], 0
    for batch in batches:
        for k in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(k, BLOCK_ROWS)
            if rows + part.num_rows > BLOCK_ROWS:
                yield pa.concat_batches(waiting)
                waiting, rows = [], 0
            waiting.append(part)
            rows += part.num_rows
    if rows:
        yield pa.concat_batches(waiting)


def _cut(x: np.ndarray, parts: int) -> np.ndarray:
    return x.reshape(len(x), parts, -1).transpose(1, 0, 2)


def fit_codebooks(vectors: DataFrame, first: np.ndarray, rounds: int) -> np.ndarray:
    """Codebooks (parts x entries x width) after ``rounds`` of assignment and averaging, from ``first``."""
    books = first
    for _ in range(rounds):
        shared = vectors.sparkSession.sparkContext.broadcast(books)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            now = shared.value
            numbers, sums = np.zeros(now.shape[:2], np.int64), np.zeros(now.shape, np.int64)
            for block in _blocks(batches):
                _, n, s = nearest(_cut(matrix(block.column(0)), len(now)), list(now))
                numbers, sums = numbers + n, sums + s
            used = np.flatnonzero(numbers.ravel().repeat(now.shape[2]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array(sums.ravel()[used]), pa.array(numbers.ravel()[used // now.shape[2]])],
                names=["place", "part", "n"])

        found = (vectors.select("x").mapInArrow(run, "place bigint, part bigint, n bigint")
                 .groupBy("place").agg(F.sum("part").alias("total"), F.sum("n").alias("n")).toPandas())
        flat = books.ravel().copy()
        flat[found["place"].to_numpy(np.int64)] = found["total"].to_numpy(np.int64) // found["n"].to_numpy(np.int64)
        books = flat.reshape(books.shape)
    return books


def encode(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, id_col: str = "vec_id",
           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``id_col``, code, error, label_error and codebooks_sha256 of every row with a usable vector.

    code holds two hex digits per part (up to 256 entries). Codebooks start with
    the vectors of the ``entries`` smallest ids (of equal ids, the smallest
    vectors). error is the squared distance between the vector, as integers of
    256 times its values, and what its code stands for; label_error sums it over
    equal labels, NULL being one.

    Rows whose vector is NULL, empty, of an unusual length or holds a NULL, NaN
    or infinite value are dropped. The length has to be a multiple of ``parts``.
    An empty table gives an empty result.
    """
    spark = rows.sparkSession
    root = scratch_dir(spark, "vector-codes")
    kinds = {c: rows.schema[c].dataType.simpleString() for c in (id_col, label_col)}
    named = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    integer_vectors(named, "id", "vector", "label").write.parquet(f"{root}/vectors")
    vectors, length = of_usual_length(spark.read.parquet(f"{root}/vectors"))
    if not length:
        return spark.createDataFrame([], f"`{id_col}` {kinds[id_col]}, code string, error bigint, label_error bigint, "
                                         "codebooks_sha256 string")
    if length % parts:
        raise ValueError(f"vectors of {length} values cannot be cut into {parts} equal parts")
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "x").select("x").limit(entries).toArrow().column(0)
    books = fit_codebooks(vectors, _cut(matrix(first), parts).copy(), rounds)
    shared = spark.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            points = _cut(matrix(block.column(2)), parts)
            codes = nearest(points, list(shared.value))[0]
            error = ((points - np.take_along_axis(shared.value, codes[:, :, None], 1)) ** 2).sum(axis=(0, 2))
            digits = codes.T.astype(np.uint8).tobytes().hex()
            yield pa.RecordBatch.from_arrays(
                [block.column(0), block.column(1),
                 pa.array([digits[k:k + 2 * parts] for k in range(0, len(digits), 2 * parts)]), pa.array(error)],
                names=["id", "label", "code", "error"])

    (vectors.select("id", "label", "x").mapInArrow(
        run, f"id {kinds[id_col]}, label {kinds[label_col]}, code string, error bigint").write.parquet(f"{root}/codes"))
    coded = spark.read.parquet(f"{root}/codes")
    per_label = small_side(coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(per_label, F.col("label").eqNullSafe(F.col("same")))
            .select(F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def embedding_codes_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sixteen-byte code of every embedding, with what it loses."""
    return encode(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
