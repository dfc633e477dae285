"""Exact nearest vectors by inner product, with a ball tree in each shard.

Vectors are dealt into shards of bounded size. In each shard a ball tree bounds the inner product of a query
with all vectors of a node, and a query visits the node with the larger bound first. Its k-th best score so
far closes all nodes that cannot beat it. A first search of one shard gives every query a k-th score to
share with its searches of all other shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverflow.session import materialize, prepare

TOP, SHARD, QUERIES, LEAF = 10, 8192, 2048, 128


class BallTree:
    """Whole-number vectors in nested balls; every leaf keeps its vectors in the order of their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self._ids, self._vectors = ids[order], vectors[order]
        self._nodes: list[tuple] = []
        self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> int:
        points = self._vectors[rows]
        centre = points.mean(axis=0)
        away = ((points - centre) ** 2).sum(axis=1)
        node, radius = len(self._nodes), float(np.sqrt(away.max()))
        self._nodes.append(())
        children = None
        if len(rows) > LEAF and radius > 0:
            one = points[away.argmax()]
            other = points[((points - one) ** 2).sum(axis=1).argmax()]
            side = points @ (other - one)
            middle = np.argpartition(side, len(rows) // 2)
            children = (self._build(np.sort(rows[middle[:len(rows) // 2]])), self._build(np.sort(rows[middle[len(rows) // 2:]])))
        self._nodes[node] = (centre, radius, children, rows if children is None else None)
        return node

    def search(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the k best vectors of each query, the smaller id first among equal scores.

        Vectors with a query's own id are left out, and so may be those that score below ``least``. Places
        that stay empty have the score -inf.
        """
        scores, ids = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)
        lengths = np.sqrt((queries ** 2).sum(axis=1))

        def bound(node: int, who: np.ndarray) -> np.ndarray:
            centre, radius = self._nodes[node][:2]
            return (queries[who] @ centre + lengths[who] * radius) * (1 + 1e-9 * np.sign(queries[who] @ centre)) + 1e-3

        def visit(node: int, who: np.ndarray) -> None:
            who = who[bound(node, who) >= np.maximum(scores[who, -1], least[who])]
            if not len(who):
                return
            _, _, children, rows = self._nodes[node]
            if children is None:
                for start in range(0, len(rows), 1024):
                    self._compare(rows[start:start + 1024], who, query_ids, queries, scores, ids)
                return
            left, right = children
            first = bound(left, who) >= bound(right, who)
            visit(left, who[first])
            visit(right, who)
            visit(left, who[~first])

        visit(0, np.arange(len(queries)))
        return scores, ids

    def _compare(self, rows, who, query_ids, queries, scores, ids) -> None:
        k = scores.shape[1]
        found = queries[who] @ self._vectors[rows].T
        found[query_ids[who][:, None] == self._ids[rows][None, :]] = -np.inf
        all_scores = np.hstack([scores[who], found])
        all_ids = np.hstack([ids[who], np.broadcast_to(self._ids[rows], found.shape)])
        best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
        scores[who], ids[who] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)


def _packed(rows: DataFrame, keys: list[str], ids: str, vectors: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.collect_list("vec_id").alias(ids), F.flatten(F.collect_list("vector")).alias(vectors))


def _search(pairs: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score): the k best of each shard for each query of the block beside it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i].values.to_numpy(zero_copy_only=False) for name in ("ids", "vectors", "query_ids", "queries", "least")}
                width = batch["width"][i].as_py()
                query_ids = row["query_ids"]
                tree = BallTree(row["ids"], row["vectors"].reshape(-1, width))
                scores, ids = tree.search(query_ids, row["queries"].reshape(-1, width), row["least"], k)
                at, place = np.nonzero(np.isfinite(scores))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[at]), pa.array(ids[at, place]), pa.array(scores[at, place].astype(np.int64))],
                    ["query_id", "vec_id", "score"])

    return pairs.select("width", "ids", "vectors", "query_ids", "queries", "least").mapInArrow(
        run, "query_id long, vec_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k vectors with the largest inner product.

    Both tables: vec_id and vector, an array of whole numbers as doubles. Scores are exact while they stay
    under 2^53. Vectors of another length than the query's are not compared with it, and rows with the
    query's own id are left out. Equal scores rank by the smaller id, and repeated rows count once. Without
    vectors or queries the result is empty.
    """
    vectors = materialize(vectors.distinct().withColumn("width", F.size("vector")), "vectors")
    queries = materialize(queries.distinct().withColumn("width", F.size("vector")), "query-vectors")
    shards, blocks = (max(1, -(-table.count() // size)) for table, size in ((vectors, SHARD), (queries, QUERIES)))
    spread = F.xxhash64("vec_id")
    shard_rows = materialize(_packed(vectors.withColumn("shard", F.pmod(spread, F.lit(shards))), ["width", "shard"], "ids", "vectors")
                             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))), "vector-shards")
    asked = queries.withColumn("block", F.pmod(spread, F.lit(blocks)).cast("int"))

    def beside(rows: DataFrame, asked: DataFrame) -> DataFrame:
        packed = asked.groupBy("width", "block").agg(
            F.collect_list("vec_id").alias("query_ids"), F.flatten(F.collect_list("vector")).alias("queries"),
            F.collect_list("least").alias("least"))
        return rows.join(packed, ["width", "block"]).repartition(shards * blocks, "shard", "block")

    first = materialize(_search(beside(shard_rows.where("shard = 0"), asked.withColumn("least", F.lit(float("-inf")))), k), "first-scores")
    known = first.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("kth")).where(F.col("n") == k).select(
        F.col("query_id").alias("vec_id"), F.col("kth").cast("double").alias("least"))
    rest = _search(beside(shard_rows.where("shard > 0"), asked.join(known, "vec_id", "left").fillna(float("-inf"), ["least"])), k)
    return _best(first.unionByName(rest), k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest embeddings of each one whose id is divisible by 100, among all others.

    Components x are taken as floor(1024 x). Vectors that are null or hold a null, NaN or infinite component,
    and rows without an id, take no part.
    """
    prepare(spark)
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(
        ~F.coalesce(broken, F.lit(True))).select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("vector"))
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))
