"""Whiten vectors along their principal directions.

The directions are found without the covariance matrix. Each pass over the stored vectors
multiplies the centred matrix X with a narrow block Q and gives XᵀXQ. A Chebyshev polynomial of
such products damps the part of the spectrum that is not wanted; QR and a Rayleigh-Ritz step then
give the directions, until the residual of every wanted one certifies it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bramble.llm.tables import stored

#: Directions that are followed beside the wanted ones; the more, the fewer passes.
BESIDE = 28
#: Products between two QR steps.
DEGREE = 8
#: Residual, as a share of the eigenvalue, from which on a direction is certain.
CERTAIN = 1e-13
MOST_STEPS = 200


def rows_of(column: pa.Array) -> np.ndarray:
    """A column of vectors of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def summed(vectors: DataFrame, width: int,
           product: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all batches of ``product``, a matrix of ``width`` columns, added up by Spark."""
    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(product(rows_of(batch.column(0))) for batch in batches if batch.num_rows)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int32()), *map(pa.array, total.T)], ["i", *columns])
    columns = [f"c{j}" for j in range(width)]
    rows = (vectors.select("vector").mapInArrow(
        partial_sums, ", ".join(["i int", *(f"{c} double" for c in columns)]))
        .groupBy("i").agg(*map(F.sum, columns)).collect())
    return np.array([row[1:] for row in sorted(rows)])


def leading_directions(multiply: Callable[[np.ndarray], np.ndarray], dims: int,
                       wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues and their unit eigenvectors (columns) of a symmetric matrix without
    negative eigenvalues, of which only products with a block of vectors are known."""
    block = np.linalg.qr(np.random.default_rng(0).normal(size=(dims, min(dims, wanted + BESIDE))))[0]
    least = np.inf
    for _ in range(MOST_STEPS):
        image = multiply(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max()
        # rounding sets a floor under the residual: stop there too
        if residual <= CERTAIN * values[0] or (residual >= least and least <= 1e-9 * values[0]):
            break
        least = min(least, residual)
        # the polynomial stays within 1 from 0 to the least eigenvalue of the block
        half = max(values[-1] / 2, 1e-12 * values[0])
        before, block = block, image / half - block
        for _ in range(DEGREE - 1):
            before, block = block, 2 * (multiply(block) / half - block) - before
        block = np.linalg.qr(block)[0]
    return values[:wanted], block[:, :wanted]


def whiten(vectors: DataFrame, components: int) -> DataFrame:
    """Vectors along their ``components`` principal directions, scaled to variance 1.

    ``vectors`` has vec_id and vector (whole numbers of any numeric type). Mean and covariance
    count each distinct vector once. One row per vector and component (from 1, by falling
    variance): vec_id, component, n (distinct vectors), deviation (squared distance from the mean
    times n squared, exact; NULL beyond 64 bits), whitened, explained (share of the variance) and
    identity_error (greatest deviation of the covariance of the result from the identity).

    Directions without variance are left out, so a single distinct vector or an empty table gives
    no rows. Only vectors of the most frequent length (of equals the greatest) take part.
    """
    vectors = stored(vectors.select("vec_id", F.transform("vector", lambda x: x.cast("long"))
                                    .alias("vector")), "whole-vectors")
    lengths = vectors.groupBy(F.size("vector").alias("dims")).count()
    common = lengths.where("dims > 0").orderBy(F.desc("count"), F.desc("dims")).first()
    dims = common["dims"] if common else 0
    vectors = vectors.where(F.size("vector") == dims)
    distinct = stored(vectors.select("vector").distinct(), "distinct-vectors")
    sums = (distinct.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("sum"))
            .orderBy("pos").collect())
    sums, n = [row["sum"] for row in sums], distinct.count()
    nothing = vectors.sparkSession.createDataFrame(
        [], "vec_id long, component int, n long, deviation long, whitened double, "
        "explained double, identity_error double")
    if n < 2:
        return nothing
    mean = np.array([s / n for s in sums])
    centred = lambda x: x - mean
    trace = summed(distinct, 1, lambda x: (centred(x) ** 2).sum(0)[:, None]).sum() / n
    values, directions = leading_directions(
        lambda q: summed(distinct, q.shape[1], lambda x: centred(x).T @ (centred(x) @ q)) / n,
        dims, min(components, dims))
    real = values > 1e-12 * trace
    if not real.any():
        return nothing
    scaled = directions[:, real] / np.sqrt(values[real])
    covariance = summed(distinct, real.sum(),
                        lambda x: (centred(x) @ scaled).T @ (centred(x) @ scaled)) / n
    error = float(np.abs(covariance - np.eye(real.sum())).max())

    @F.pandas_udf("array<double>")
    def project(column: pd.Series) -> pd.Series:
        return pd.Series(list(centred(np.stack(column)) @ scaled))

    def square(x: Column, s: Column) -> Column:
        off = F.try_subtract(F.try_multiply(F.lit(n), x), s)
        return F.try_multiply(off, off)

    deviation = F.aggregate(F.zip_with("vector", F.lit(sums), square), F.lit(0).cast("long"),
                            F.try_add)
    explained = F.lit((values[real] / trace).tolist())
    return (vectors.select("vec_id", deviation.alias("deviation"),
                           F.posexplode(project("vector")).alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(error).alias("identity_error")))
