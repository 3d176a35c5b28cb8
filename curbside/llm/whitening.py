"""Whiten embedding vectors: uncorrelated components of variance 1.

Entries are first rounded to whole steps. Equal vectors then form one group, and all
work is done once a group: sums, the covariance and the whitened components count a
group as often as it has rows. The covariance is a product of centred matrices, summed
over all tasks; only that table, as wide as the vectors, reaches the driver. At the
end each row takes the components of its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.session import ensure_checkpoint_dir

#: Components with a smaller share of the largest eigenvalue count as without variance.
LEAST = 1e-12
WHITENED = "x array<long>, weight long, deviation decimal(38,0), whitened array<double>"


def steps(vector: Column, per_unit: int, offset: int) -> Column:
    """Entries as whole steps of ``1 / per_unit``, from ``offset``."""
    return F.transform(vector.cast("array<double>"), lambda c: F.floor(c * per_unit) + F.lit(offset).cast("long"))


def complete(vector: Column) -> Column:
    """Whether the vector has entries, and all of them are finite numbers."""
    value = vector.cast("array<double>")
    return F.coalesce((F.size(value) > 0) & F.forall(value, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))), F.lit(False))


def _total(groups: DataFrame, vector: str, size: int, kind: str, product, height: int) -> np.ndarray:
    """``product(matrix, weights)``, a table of ``height`` rows, summed over all groups."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((height, size), np.int64 if kind == "long" else np.float64)
        for batch in batches:
            matrix = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), size)
            total += product(matrix, batch.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(range(height), pa.int64()), pa.array(total.tolist())], ["at", "line"])

    rows = groups.select(vector, "weight").mapInArrow(run, f"at long, line array<{kind}>")
    lines = rows.groupBy("at").agg(F.array(*[F.sum(F.col("line")[i]) for i in range(size)]).alias("line")).collect()
    return np.array([r.line for r in sorted(lines)])


def _covariance(groups: DataFrame, vector: str, n: int, total: np.ndarray) -> np.ndarray:
    """The weighted covariance of a column of vectors with these sums, centred
    before it is multiplied: whole numbers exactly, with one rounding at the end."""
    def product(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = (matrix * n - total) / n
        return (centred * weights[:, None]).T @ centred
    return _total(groups, vector, len(total), "double", product, len(total)) / n


def _squares(scaled: np.ndarray) -> list[int]:
    """The exact sum of squares of each row."""
    if len(scaled) and float(np.abs(scaled).max()) ** 2 * scaled.shape[1] >= 2 ** 62:
        scaled = scaled.astype(object)
    return (scaled * scaled).sum(axis=1).tolist()


def whiten(vectors: DataFrame, components: int = 32, per_unit: int = 64, offset: int = 1_000_000, weighted: bool = True,
           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: ``id_col, n, deviation, whitened, explained, identity_error``.

    Entries are taken as whole steps (``floor(per_unit * c) + offset``). ``whitened``
    holds the vector's components by falling variance, ``components`` at most, each
    scaled to variance 1; the sign of a component is the same for all rows.
    ``explained`` holds each component's share of all variance. ``n`` is the number of
    vectors that the covariance counts: all rows, or with ``weighted=False`` each
    distinct vector once. ``deviation`` is the sum of ``(n * x - sum of x) ** 2`` over the
    entries, and ``identity_error`` the largest departure of the whitened covariance
    from the identity, one value for all rows.

    Vectors that are NULL, empty, or hold NULL, NaN or infinite entries are left out;
    the others must have one length. Components without variance are left out, so equal
    vectors alone have none. Repeated rows and NULL ids stay, other columns are
    ignored, and a table without vectors gives an empty result.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.where(complete(F.col(vector_col))).select(id_col, steps(F.col(vector_col), per_unit, offset).alias("x"))
    groups = rows.groupBy("x").agg((F.count(F.lit(1)) if weighted else F.lit(1).cast("long")).alias("weight")).checkpoint()
    n, shortest, size = groups.agg(F.sum("weight"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if shortest != size:
        raise ValueError(f"vectors have between {shortest} and {size} entries")
    empty = np.zeros((0, 0))
    total = _total(groups, "x", size, "long", lambda m, w: w @ m, 1)[0] if n else empty[0:0].ravel()
    values, axes = np.linalg.eigh(_covariance(groups, "x", n, total)) if n else (total, empty)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > LEAST * max(values.max(initial=0), LEAST)]
    scaled, explained = axes[:, order] / np.sqrt(values[order]), values[order] / (values.sum() or 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1) * n - total
            squares = pa.array([Decimal(s) for s in _squares(apart)], pa.decimal128(38))
            yield pa.RecordBatch.from_arrays([*batch.columns, squares, pa.array((apart / n @ scaled).tolist(), pa.list_(pa.float64()))],
                                             ["x", "weight", "deviation", "whitened"])

    whitened = groups.mapInArrow(run, WHITENED).checkpoint()
    error = 0.0
    if len(order):
        sums = _total(whitened, "whitened", len(order), "double", lambda m, w: w @ m, 1)[0]
        error = float(np.abs(_covariance(whitened, "whitened", n, sums) - np.eye(len(order))).max())
    return rows.join(whitened, "x").select(
        id_col, F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(explained.tolist()).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
