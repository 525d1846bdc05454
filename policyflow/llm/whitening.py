"""Embeddings turned into uncorrelated components of unit variance.

The vectors are put on a grid of whole numbers, so their scatter matrix is exact
and does not depend on how Spark deals the rows.  Its largest eigenvalues come
from its exact characteristic polynomial.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.llm import exact_spectrum
from policyflow.llm.staging import slices, staged

_LIMB = 20           # products of two such numbers, summed over 4,096 rows, are exact as doubles
_ROWS = 1 << 12
_PRIMES_A_TASK = 16


def _matrix(column: pa.ListArray) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _scatter(rows: np.ndarray) -> np.ndarray:
    """The exact sum of outer products of whole-number rows, as Python integers."""
    parts = []
    while len(rows) and np.abs(rows).max() >= 1 << _LIMB:
        parts.append((rows & (1 << _LIMB) - 1).astype(float))
        rows = rows >> _LIMB
    parts.append(rows.astype(float))
    out = np.zeros((rows.shape[1],) * 2, dtype=object)
    for at in range(0, len(rows), _ROWS):
        for i, a in enumerate(parts):
            for k, b in enumerate(parts):
                product = a[at:at + _ROWS].T @ b[at:at + _ROWS]
                out += product.astype(np.int64).astype(object) << _LIMB * (i + k)
    return out


def on_grid(vectors: DataFrame, id_col: str, vector_col: str, steps: int) -> DataFrame:
    """(id, x): entries as whole numbers of 1 / `steps`, rounded down.

    Left out are null vectors, vectors with a null or non-finite entry or one
    beyond 2**52 steps, and vectors whose length is not the most frequent one.
    """
    entry = lambda c: F.col("v").isNotNull() & F.forall("v", c)
    usable = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
              .filter(entry(lambda c: F.coalesce(F.abs(c) * steps < 2.0**52, F.lit(False))) & (F.size("v") > 0)))
    rows = staged(usable.select("id", F.transform("v", lambda c: F.floor(c * steps)).alias("x")), "grid-vectors")
    usual = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.filter(F.size("x") == (usual.length if usual else 0))


def _sums(distinct: DataFrame, length: int) -> tuple[int, list[int], exact_spectrum.Matrix]:
    """Number, sums and scatter of all rows; each task sends one exact partial matrix."""
    upper = np.triu_indices(length)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, sums, n = np.zeros((length, length), dtype=object), np.zeros(length, dtype=object), 0
        for part in slices(batches, "x"):
            x = _matrix(part.column("x"))
            total += _scatter(x)
            sums += x.sum(axis=0).astype(object)
            n += len(x)
        if n:
            values = [*total[upper], *sums, n]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(values)), pa.int32()),
                 pa.array(map(str, values), pa.string())], ["at", "value"])

    added = (distinct.mapInArrow(partial, "at int, value string")
             .groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).orderBy("at").collect())
    values = [int(r.value) for r in added]
    scatter = [[0] * length for _ in range(length)]
    for i, k, v in zip(*upper, values):
        scatter[i][k] = scatter[k][i] = v
    return values[-1], values[-1 - length:-1], scatter


def _polynomial(spark, matrix: exact_spectrum.Matrix) -> list[int]:
    """The characteristic polynomial; tasks compute it modulo some primes each."""
    chosen = exact_spectrum.enough_primes(matrix)
    groups = -(-len(chosen) // _PRIMES_A_TASK)

    def images(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for g in batch.column("id").to_pylist():
                own = chosen[g * _PRIMES_A_TASK:(g + 1) * _PRIMES_A_TASK]
                found = exact_spectrum.polynomials(matrix, own)
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(found.tolist())], ["p", "image"])

    found = spark.range(0, groups, 1, groups).mapInArrow(images, "p long, image array<long>").collect()
    return exact_spectrum.combine([r.image for r in found], [r.p for r in found])


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", steps: int = 64,
           most: int = 16) -> DataFrame:
    """Whitened components of each vector: (id, n, deviation, whitened, explained, identity_error).

    Entries are first rounded down to multiples of 1 / `steps`.  The components are
    fitted to the `n` different vectors, so copies carry no extra weight: they are
    the unit eigenvectors of the covariance, by falling variance, up to `most` and
    none without variance.  `whitened` holds a value of about unit variance for each,
    `explained` each one's share of the whole variance.  `deviation` is the squared
    distance of n times the vector from the sum of all, in grid steps, exact.
    `identity_error` is the largest entry by which the covariance of the whitened
    values differs from the identity matrix.

    Null vectors, those with null, non-finite or extremely large entries, and those of an
    unusual length are left out.  Repeated rows come out as often as they go in.  An
    empty table gives an empty result; equal vectors alone have no components.

    Only sums reach the driver: numbers for each pair of dimensions, whatever the rows.
    """
    spark = vectors.sparkSession
    rows = on_grid(vectors, id_col, vector_col, steps)
    kind = rows.schema["id"].dataType.simpleString()
    out = f"id {kind}, n long, deviation decimal(38,0), whitened array<double>"
    distinct = staged(rows.select("x").distinct(), "distinct-vectors")
    one = distinct.first()
    if one is None:
        return (spark.createDataFrame([], f"{out}, explained array<double>, identity_error double")
                .withColumnRenamed("id", id_col))
    n, sums, scatter = _sums(distinct, len(one.x))
    matrix = [[n * v - a * b for v, b in zip(row, sums)] for row, a in zip(scatter, sums)]
    total = sum(row[i] for i, row in enumerate(matrix))
    values, axes = exact_spectrum.eigenvectors(
        matrix, exact_spectrum.largest_roots(_polynomial(spark, matrix), most), most)
    project = (axes / np.sqrt(values)[:, None]).T

    def centred(x: np.ndarray) -> np.ndarray:
        """n * x - sums, exact: in 64 bits where their squares fit, else as Python integers."""
        largest = (n * float(np.abs(x).max(initial=0)) + max(map(abs, sums))) ** 2 * x.shape[1]
        whole = np.int64 if largest < 2.0**62 else object
        return x.astype(whole) * n - np.array(sums, dtype=whole)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "x"):
            far = centred(_matrix(part.column("x")))
            white = far.astype(float) @ project
            squares = (far * far).sum(axis=1)
            bounds = np.arange(len(far) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.full(len(far), n)),
                 pa.array(map(str, squares), pa.string()),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(white.ravel()))],
                ["id", "n", "deviation", "whitened"])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "x"):
            white = centred(_matrix(part.column("x"))).astype(float) @ project
            found = (white.T @ white).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(range(len(found)), pa.int32()), pa.array(found)], ["at", "value"])

    added = distinct.mapInArrow(products, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    unit = F.when(F.col("at") % (len(values) + 1) == 0, 1.0).otherwise(0.0)
    error = added.agg(F.max(F.abs(F.col("value") / n - unit)).alias("e")).first().e
    shares = F.array(*[F.lit(float(v / total)) for v in values]).cast("array<double>")
    return (rows.mapInArrow(apply, out.replace("decimal(38,0)", "string"))
            .withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))
            .withColumn("explained", shares).withColumn("identity_error", F.lit(error).cast("double"))
            .withColumnRenamed("id", id_col))
