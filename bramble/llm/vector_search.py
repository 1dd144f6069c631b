"""Exact nearest vectors by inner product, with a vector-approximation file.

Every component is kept as the number of its cell in a grid of 256 cells. The cells alone give
bounds for the score of a vector; exact vectors are read in the order of their bounds, until no
other one can reach the best ``k``. Queries and vectors meet in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bramble.llm.tables import stored

QUERY_BLOCK, VECTOR_BLOCK = 4096, 8192
CELLS = 256
#: Exact vectors that are read at a time.
READ = 32


def whole_components(vectors: DataFrame, scale: float, vec_id: str = "vec_id",
                     vector: str = "embedding") -> DataFrame:
    """Vectors (vec_id, vector) with components floor(scale * x). Vectors that are NULL or have a
    NULL or non-finite component are left out, and so are those without a vec_id."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (vectors.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & finite)
            .select(F.col(vec_id).alias("vec_id"), F.transform(
                vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")))


def approximate(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cell of every component, and the lower end and width of the cells of each dimension."""
    low = vectors.min(0)
    width = np.maximum((vectors.max(0) - low) / CELLS, 1e-9)
    return np.minimum((vectors - low) / width, CELLS - 1).astype(np.uint8), low, width


def search_block(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of the block for each query: query_id, vec_id, score."""
    found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if queries.empty or vectors.empty:
        return pd.DataFrame(found)
    exact, ids = np.stack(vectors["vector"]), vectors["vec_id"].to_numpy()
    whole = exact.astype(np.int64)
    cells, low, width = approximate(exact)
    centres = (low + (cells + 0.5) * width).T
    asked, asked_ids = np.stack(queries["vector"]), queries["vec_id"].to_numpy()
    for at in range(0, len(asked), 256):
        block = asked[at:at + 256]
        near = block @ centres
        slack = np.abs(block) @ (width / 2) * (1 + 1e-6) + 1e-6 * np.abs(near).max(1) + 1e-6
        for q, query_id, score, off in zip(block.astype(np.int64), asked_ids[at:at + 256], near, slack):
            score[ids == query_id] = -np.inf
            sure = np.partition(score, -k)[-k] - off if len(score) > k else -np.inf
            possible = np.flatnonzero((score + off >= sure) & (score > -np.inf))
            possible = possible[np.argsort(-score[possible], kind="stable")]
            rows, scores = np.empty(0, int), np.empty(0, np.int64)
            for start in range(0, len(possible), READ):
                if len(scores) >= k and score[possible[start]] + off < scores[k - 1]:
                    break
                read = possible[start:start + READ]
                rows, scores = np.append(rows, read), np.append(scores, whole[read] @ q)
                best = np.lexsort((ids[rows], -scores))[:k]
                rows, scores = rows[best], scores[best]
            found["query_id"].append(np.full(len(rows), query_id))
            found["vec_id"].append(ids[rows])
            found["score"].append(scores)
    return pd.DataFrame({c: np.concatenate(v) for c, v in found.items()})


def nearest(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id and vector (whole numbers). Vectors with the id of the query take no
    part, ties go to the smaller vec_id, and only vectors of equal length are compared. Repeated
    ids: any one of the query rows asks, and each vector row can be found.
    """
    queries = stored(queries.dropDuplicates(["vec_id"]), "queries")
    vectors = stored(vectors, "vectors")
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1
    vector_blocks = -(-vectors.count() // VECTOR_BLOCK) or 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["length", "q", "v"]
    asked = queries.select("*", F.size("vector").alias("length"), block(query_blocks).alias("q"),
                           every(vector_blocks).alias("v"))
    given = vectors.select("*", F.size("vector").alias("length"), block(vector_blocks).alias("v"),
                           every(query_blocks).alias("q"))
    found = asked.groupBy(*keys).cogroup(given.groupBy(*keys)).applyInPandas(
        lambda a, b: search_block(a, b, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
