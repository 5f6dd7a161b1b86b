"""Whiten embeddings with an incrementally built eigendecomposition.

1. Every part of the table keeps the spectrum of the vectors it has read. A block of vectors is centred and
   rotated into at most as many rows as there are dimensions (a rotation of rows changes no covariance). Each
   row is then a rank-one update: the new eigenvalues are the roots of the secular equation. Directions that the
   row does not touch, and equal eigenvalues, are deflated.
2. Spectra of parts are combined by the same updates, one for each eigenvector of the other part and one for
   the distance of the means, first in groups of parts and then for all.
3. One more pass projects the covariance on the directions found (Rayleigh-Ritz). Its exact eigenvectors there
   correct what rounding has left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.session import work_folder, write_and_reload

#: Spectra that one task of the first round combines.
GROUP = 64
SUMMARY = "part long, n long, mean array<double>, spread array<double>, axes array<double>"


def rank_one_update(spread: np.ndarray, axes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors (columns) of ``axes @ diag(spread) @ axes.T + outer(row, row)``.

    ``spread`` is ascending, and so is the result.
    """
    z = axes.T @ row
    small = 8 * np.finfo(float).eps * max(spread[-1], z @ z)
    # Deflation: in the space of equal eigenvalues a reflection leaves one direction that the row touches.
    cuts = np.flatnonzero(np.diff(spread) > small) + 1
    for low, high in zip([0, *cuts], [*cuts, len(z)], strict=True):
        if high - low > 1 and (norm := np.linalg.norm(z[low:high])) > 0:
            left = -np.copysign(norm, z[high - 1])
            mirror = z[low:high].copy()
            mirror[-1] -= left
            mirror /= np.linalg.norm(mirror)
            axes[:, low:high] -= 2 * np.outer(axes[:, low:high] @ mirror, mirror)
            z[low:high] = 0
            z[high - 1] = left
    touched = np.abs(z) > np.sqrt(np.finfo(float).eps * small)
    if not touched.any():
        return spread, axes
    # Roots of 1 + sum(z**2 / (d - x)): one above each d, found by its distance from the nearer pole.
    d, z2 = spread[touched], z[touched] ** 2
    width = np.append(np.diff(d), z2.sum())
    gaps = d[:, None] - d
    upper = 1 + (z2[:, None] / (gaps - width / 2)).sum(axis=0) < 0
    upper[-1] = False
    pole = np.arange(len(d)) + upper
    gaps = gaps[:, pole]
    low, high = np.where(upper, -width / 2, 0), np.where(upper, 0, width / 2)
    high[-1] = width[-1]
    for _ in range(45):
        middle = (low + high) / 2
        above = 1 + (z2[:, None] / (gaps - middle)).sum(axis=0) < 0
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    shift = np.where(upper, low, high)  # never 0, so every root stays between its poles
    away = gaps - shift  # d[j] - root[i]
    # The row for which these roots are exact: its eigenvectors are orthogonal whatever the roots' rounding.
    apart = d[:, None] - d
    np.fill_diagonal(apart, -1)
    exact = np.copysign(np.sqrt(np.abs(np.prod(away / apart, axis=1))), z[touched])
    vectors = exact[:, None] / away
    vectors /= np.linalg.norm(vectors, axis=0)
    spread, axes = spread.copy(), axes.copy()
    spread[touched] = d[pole] + shift
    axes[:, touched] = axes[:, touched] @ vectors
    order = np.argsort(spread, kind="stable")
    return spread[order], axes[:, order]


@dataclass
class Spectrum:
    """Eigenvalues and eigenvectors of the centred sums of squares of ``n`` vectors."""

    n: int
    mean: np.ndarray
    spread: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, n: int, mean: np.ndarray, rows: np.ndarray) -> None:
        """Add ``n`` vectors by their mean and by rows whose squares sum to the same as theirs, centred."""
        if self.n:
            rows = np.vstack([rows, np.sqrt(self.n * n / (self.n + n)) * (mean - self.mean)])
        for row in rows:
            self.spread, self.axes = rank_one_update(self.spread, self.axes, row)
        self.n += n
        self.mean = self.mean + (mean - self.mean) * (n / self.n)

    def summary(self, part: int) -> list:
        return [part, self.n, self.mean, self.spread, self.axes.ravel()]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _part_spectrum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = part = None
    for batch in batches:
        if len(batch):
            vectors, part = _matrix(batch.column(1)).astype(float), batch.column(0)[0].as_py()
            total = total or Spectrum.empty(vectors.shape[1])
            mean = vectors.mean(axis=0)
            total.add(len(vectors), mean, np.linalg.qr(vectors - mean, mode="r"))
    if total:
        yield pa.RecordBatch.from_pandas(pd.DataFrame([total.summary(part)], columns=["part", "n", "mean", "spread", "axes"]), preserve_index=False)


def _combine(rows: pd.DataFrame) -> pd.DataFrame:
    total = Spectrum.empty(len(rows["mean"].iloc[0]))
    for row in rows.sort_values("part").itertuples():
        axes = np.asarray(row.axes).reshape(len(row.spread), -1)
        total.add(row.n, np.asarray(row.mean), np.sqrt(np.maximum(row.spread, 0))[:, None] * axes.T)
    return pd.DataFrame([total.summary(int(rows["part"].min()))], columns=["part", "n", "mean", "spread", "axes"])


def covariance_along(vectors: DataFrame, mean: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The covariance (divisor: the number of rows) of ``x``, centred and projected on columns of ``directions``.

    Parts add up their own rows; one value for each entry of the matrix reaches the driver.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros((directions.shape[1],) * 2)
        for batch in batches:
            along = (_matrix(batch.column(0)) - mean) @ directions
            n, sums = n + len(along), sums + along.T @ along
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size, dtype=np.int32)), pa.array(sums.ravel()), pa.array(np.full(sums.size, n))], ["cell", "total", "n"])

    cells = vectors.select("x").mapInArrow(products, "cell int, total double, n long").groupBy("cell").agg(F.sum("total") / F.sum("n"))
    found = dict(map(tuple, cells.collect()))
    return np.array([found[i] for i in range(len(found))]).reshape(directions.shape[1], -1)


@dataclass
class Whitening:
    """``n`` distinct vectors with per-dimension ``sums``; ``components`` (columns) by falling ``variances``."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def fit_whitening(vectors: DataFrame, count: int | None = None) -> Whitening | None:
    """Fit on each distinct ``x`` (equally long arrays of long) once; at most ``count`` components are kept.

    Directions in which the vectors do not vary are no components. Without vectors there is no whitening.
    """
    folder = work_folder(vectors.sparkSession, "whitening")
    fit = write_and_reload(vectors.select("x").distinct(), f"{folder}/distinct")
    sums = fit.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum("value"), F.count("value")).orderBy("at").collect()
    if not sums:
        return None
    n, sums = sums[0][2], [r[1] for r in sums]
    mean = np.array([s / n for s in sums])
    parts = fit.select(F.spark_partition_id().alias("part"), "x").mapInArrow(_part_spectrum, SUMMARY)
    groups = parts.groupBy(F.expr(f"part div {GROUP}")).applyInPandas(_combine, SUMMARY)
    axes = np.array(groups.groupBy().applyInPandas(_combine, SUMMARY).first().axes).reshape(len(sums), -1)
    axes = np.linalg.qr(axes)[0]
    exact, turn = np.linalg.eigh(covariance_along(fit, mean, axes))
    total = float(exact.sum())
    varying = exact > len(sums) * np.finfo(float).eps * max(exact[-1], 0)
    order = np.flatnonzero(varying)[::-1][:count]
    components, variances = (axes @ turn)[:, order], exact[order]
    error = np.abs(covariance_along(fit, mean, components / np.sqrt(variances)) - np.eye(len(order))).max(initial=0) if len(order) else 0.0
    return Whitening(n, sums, components, variances, total, float(error))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``id, component, deviation, whitened`` for each row of ``vectors`` (``id, x``) and each component (from 1).

    ``deviation`` is the exact sum of ``(n * x - sums) ** 2``.
    """
    mean, scaled = np.array([s / model.n for s in model.sums]), model.components / np.sqrt(model.variances)
    sums, n, count = np.array(model.sums), model.n, len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            deviation = ((n * x - sums) ** 2).sum(axis=1)  # in 64-bit whole numbers
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), count)))
            component = np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))
            columns = [ids, pa.array(component), pa.array(np.repeat(deviation, count)), pa.array(((x - mean) @ scaled).ravel())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "component", "deviation", "whitened"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "x").mapInArrow(project, f"id {kind}, component int, deviation long, whitened double")


def whole_steps(rows: DataFrame, id_column: str, vector_column: str, steps: int = 256) -> DataFrame:
    """``id, x``: each vector in whole steps of ``1 / steps``, rounded down.

    Vectors that are NULL or empty or hold NULL, NaN or an infinity are left out, and so are those whose length
    is not the most frequent one (of several such, the shortest). Other columns are not read.
    """
    usable = F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    kept = rows.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v")).where((F.size("v") > 0) & usable)
    lengths = kept.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    size = lengths[0]["size"] if lengths else 0
    return kept.where(F.size("v") == size).select("id", F.transform("v", lambda c: F.floor(c * steps)).alias("x"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four directions in which embeddings vary most, each scaled to unit variance."""
    vectors = whole_steps(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id", "embedding")
    model = fit_whitening(vectors, 4)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.lit([float(v / model.total_variance) for v in model.variances]).cast("array<double>")
    return whiten(vectors, model).select(
        F.col("id").alias("vec_id"),
        "component",
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("component") - 1).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
