"""Nearest neighbours by inner product: a block matrix join on 8-bit codes with exact error bounds.

Only codes travel to the tiles. The vectors themselves are joined again for the
pairs that the bounds cannot rule out.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peloton.session import ship_with_tasks, stored

ship_with_tasks(__name__)

CODES = "vec_id long, dims int, same binary, code binary, fine binary, scale double, fine_scale double, norm double, error double, fine_error double"
PAIRS = "query_id long, vec_id long, low double, high double"


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, scales and lengths of the errors, so that vector = scale * code + error."""
    scale = np.maximum(abs(vectors).max(1), np.finfo(np.float64).tiny) / 127
    codes = np.rint(vectors / scale[:, None])
    return codes.astype(np.int8), scale, np.linalg.norm(vectors - codes * scale[:, None], axis=1)


def with_codes(vectors: DataFrame) -> DataFrame:
    """Two codes for each row of vec_id and vector: `code` of the vector, and `fine` of what that leaves.

    `same` is a digest that equal vectors share.
    """

    def each(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for dims, group in frame.groupby(frame["vector"].map(len)):
                table = np.stack(group["vector"].to_numpy()).astype(np.float64) + 0.0  # makes -0.0 a plain zero
                code, scale, error = encode(table)
                fine, fine_scale, fine_error = encode(table - code * scale[:, None])
                yield pd.DataFrame({
                    "vec_id": group["vec_id"].to_numpy(), "dims": dims, "same": [hashlib.blake2b(v.tobytes(), digest_size=16).digest() for v in table],
                    "code": [c.tobytes() for c in code], "fine": [c.tobytes() for c in fine], "scale": scale, "fine_scale": fine_scale,
                    "norm": np.linalg.norm(table, axis=1), "error": error, "fine_error": fine_error,
                })

    return vectors.select("vec_id", "vector").mapInPandas(each, CODES)


class Block:
    """The codes of some vectors as matrices."""

    def __init__(self, frame: pd.DataFrame):
        def matrix(codes: pd.Series) -> np.ndarray:
            return np.frombuffer(b"".join(codes), np.int8).reshape(len(codes), -1)

        self.ids, self.norm, self.scale = (frame[c].to_numpy() for c in ("vec_id", "norm", "scale"))
        self.error, self.fine_error = frame["error"].to_numpy(), frame["fine_error"].to_numpy()
        # Single precision holds sums of up to 1,000 products of 8-bit numbers exactly.
        self.code = matrix(frame["code"]).astype(np.float32)
        self.both = self.code * self.scale[:, None] + matrix(frame["fine"]) * frame["fine_scale"].to_numpy()[:, None]


def margin(norm: np.ndarray, error: np.ndarray, other_norm: np.ndarray, other_error: np.ndarray) -> np.ndarray:
    """How far an inner product can be from that of the codes, rounding included."""
    return error * other_norm + (norm + error) * other_error + 1e-12 * norm * other_norm


def candidates_in_tile(queries: Block, others: Block, k: int) -> pd.DataFrame:
    """The pairs of a tile that may be among the k nearest of their query, with bounds of their inner product.

    The product of two codes bounds the inner product from both sides. A pair
    is left out where k others of its tile are surely nearer; those that stay
    are bounded again, more closely, with the fine codes.
    """
    middle = np.zeros((len(queries.ids), len(others.ids)))
    for i in range(0, queries.code.shape[1], 1000):
        middle += queries.code[:, i : i + 1000] @ others.code[:, i : i + 1000].T
    middle *= queries.scale[:, None] * others.scale
    off = margin(queries.norm[:, None], queries.error[:, None], others.norm, others.error)
    low = np.where(queries.ids[:, None] == others.ids, -np.inf, middle - off)
    left = (middle + off >= kth_largest(low, k)[:, None]) & (low > -np.inf)
    out = []
    for i, row in enumerate(left):
        at = np.flatnonzero(row)
        middle = others.both[at] @ queries.both[i]
        off = margin(queries.norm[i], queries.fine_error[i], others.norm[at], others.fine_error[at])
        near = middle + off >= kth_largest((middle - off)[None], k)
        out.append((np.full(near.sum(), queries.ids[i]), others.ids[at[near]], (middle - off)[near], (middle + off)[near]))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "low", "high"), map(np.concatenate, zip(*out, strict=True)), strict=True)))


def kth_largest(rows: np.ndarray, k: int) -> np.ndarray:
    """The k-th largest number of each row; minus infinity for shorter rows."""
    return np.partition(rows, -k, axis=1)[:, -k] if rows.shape[1] >= k else np.full(len(rows), -np.inf)


def usable_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Rows (vec_id, vector) that can take part: not null, all components finite, not all zero; of a repeated id, the smallest vector."""
    rows = table.select(F.col(id_column).alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20, query_block: int = 1024, vector_block: int = 4096) -> DataFrame:
    """The k vectors with the largest inner product for each query, without the query itself.

    Both tables hold vec_id and vector, as from `usable_vectors`; columns of
    other names are not read. Their 8-bit codes are computed once and cut into
    blocks by a hash of the id, and each pair of a query block and a vector block
    is one small matrix product. Over all tiles of a query, the k-th best lower
    bound rules out most other pairs. The others are computed in double precision from
    the vectors and merged by heaps of k. Vectors of different lengths are not
    compared. Ties go to the smaller vec_id; a query with fewer than k candidates
    gets them all, and without queries or vectors the result is empty.

    Returns query_id, rank (from 1), vec_id, score.
    """
    # Of equal vectors, only the first k by id can be among the k nearest, or k + 1 where the query is one of them.
    first_ids = Window.partitionBy("dims", "same").orderBy("vec_id")
    codes = with_codes(vectors).withColumn("place", F.row_number().over(first_ids)).where(F.col("place") <= k + 1).drop("place", "same")
    query_codes, codes = stored(with_codes(queries).drop("same"), "query-codes"), stored(codes, "codes")
    across = max(1, math.ceil(query_codes.count() / query_block))
    down = max(1, math.ceil(codes.count() / vector_block))

    def blocks(table: DataFrame, own: int, other: int, own_name: str, other_name: str) -> DataFrame:
        own_block = F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int").alias(own_name)
        return table.select("*", own_block, F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(other_name))

    def tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "low": [], "high": []})
        return candidates_in_tile(Block(left), Block(right), k)

    key = ["dims", "row", "column"]
    left, right = blocks(query_codes, across, down, "row", "column"), blocks(codes, down, across, "column", "row")
    pairs = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(tile, PAIRS)
    pairs = stored(pairs, "near-pairs")
    best_low = Window.partitionBy("query_id").orderBy(F.desc("low"), "vec_id")
    enough = pairs.select("query_id", "low", F.row_number().over(best_low).alias("place")).where(F.col("place") <= k)
    enough = enough.groupBy("query_id").agg(F.when(F.count("low") == k, F.min("low")).otherwise(-math.inf).alias("enough"))
    left_over = pairs.join(enough, "query_id").where("high >= enough").select("query_id", "vec_id")
    both = left_over.join(vectors.select("vec_id", F.col("vector").alias("other")), "vec_id").join(
        queries.select(F.col("vec_id").alias("query_id"), "vector"), "query_id"
    )
    scored = both.mapInPandas(inner_products, "query_id long, vec_id long, score double")
    by_query = scored.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInPandas(lambda frames: merge_by_heaps(frames, k), "query_id long, rank int, vec_id long, score double")


def inner_products(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The inner product of each pair of vectors, in double precision."""
    for frame in frames:
        score = [float((np.asarray(v, np.float64) * np.asarray(o, np.float64)).sum()) for v, o in zip(frame["vector"], frame["other"], strict=True)]
        yield frame[["query_id", "vec_id"]].assign(score=score)


def merge_by_heaps(frames: Iterable[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The k best pairs of each query, whose pairs come one after another. Only k pairs of one query are held."""
    query, heap = None, []

    def ranked() -> list[tuple]:
        return [(query, rank, -other, score) for rank, (score, other) in enumerate(sorted(heap, reverse=True), 1)]

    for frame in frames:
        out = []
        for query_id, vec_id, score in zip(frame["query_id"], frame["vec_id"], frame["score"], strict=True):
            if query_id != query:
                out += ranked()
                query, heap = query_id, []
            if len(heap) < k:
                heapq.heappush(heap, (score, -vec_id))
            else:
                heapq.heappushpop(heap, (score, -vec_id))
        yield pd.DataFrame(out, columns=["query_id", "rank", "vec_id", "score"])
    yield pd.DataFrame(ranked(), columns=["query_id", "rank", "vec_id", "score"])
