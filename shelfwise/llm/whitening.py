"""Whitening of vectors: uncorrelated components of unit variance, by shifted CholeskyQR.

The centred vectors are the rows of a tall matrix A = QR. Each pass sums the
Gram matrix of the rows over all tasks, takes its Cholesky factor, and the next
pass works on rows made more orthogonal by a triangular solve. The first Gram
matrix is shifted so that its factor exists even for badly conditioned data; later
passes remove the error. The singular values and right vectors of the
combined R are those of A, without ever squaring its condition number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.topk import finite, matrix

#: Gram passes: one shifted, one to restore orthogonality, one to bring it to double precision.
PASSES = 3

#: Larger components count as this, so that sums over up to 2**31 vectors stay exact.
LARGEST = 2.0**31

EPS = np.finfo(float).eps


@dataclass
class Fit:
    """What is known so far of all vectors of one length."""

    n: int
    sums: np.ndarray
    factors: list[np.ndarray] = field(default_factory=list)
    projection: np.ndarray | None = None
    explained: np.ndarray | None = None
    identity_error: float | None = None

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the centred rows, exactly."""
        return self.n * x - self.sums

    def rows(self, x: np.ndarray) -> np.ndarray:
        """The centred rows after one triangular solve for every factor found."""
        q = self.deviations(x) / self.n
        for factor in self.factors:
            q = solve_rows(q, factor)
        return q

    def finish(self, components: int) -> None:
        """Find the principal directions from the combined factor; directions without variance are left out."""
        combined = np.eye(len(self.sums))
        for factor in self.factors:
            combined = factor @ combined
        _, values, directions = np.linalg.svd(combined)
        kept = np.flatnonzero(values > len(values) * EPS * values[0])[:components] if self.factors else []
        squares = values[kept] ** 2
        self.explained = squares / (values**2).sum()
        self.projection = directions[kept].T * np.sqrt(self.n / squares)


def solve_rows(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of the upper triangular matrix, column by column."""
    out = np.empty_like(rows)
    for j in range(len(upper)):
        out[:, j] = (rows[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


def _fixed_point(lists: pa.Array, scale: int, offset: int) -> np.ndarray:
    return np.clip(np.floor(matrix(lists) * scale), -LARGEST, LARGEST).astype(np.int64) + offset


def _summed(rows: DataFrame, blocks: Callable[[int, np.ndarray], np.ndarray], scale: int, offset: int, kind: str) -> dict[int, np.ndarray]:
    """For each vector length, the sum over all tasks of the matrices that ``blocks(length, x)`` gives.

    A task sends one matrix on. They are added up row by row in the order of their
    tasks, so the same input gives the same sum to the last bit. What reaches the driver has
    the size of one matrix.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = pc.list_value_length(batch["v"])
            for d in pc.unique(sizes).to_pylist():
                block = blocks(d, _fixed_point(batch["v"].filter(pc.equal(sizes, d)), scale, offset))
                total[d] = total[d] + block if d in total else block
        part = TaskContext.get().partitionId()
        for d, sums in total.items():
            n = len(sums)
            yield pa.record_batch([pa.array([d] * n, pa.int32()), pa.array(range(n), pa.int32()), pa.array([part] * n, pa.int32()), pa.array(sums.tolist(), pa.list_(kinds[kind]))], names=["d", "i", "part", "sums"])

    kinds = {"long": pa.int64(), "double": pa.float64()}

    def add(key: tuple, table: pa.Table) -> pa.Table:
        parts = table.sort_by("part")["sums"].combine_chunks()
        total = parts.flatten().to_numpy(zero_copy_only=False).reshape(len(parts), -1).sum(axis=0)
        return pa.table({"d": [key[0]], "i": [key[1]], "sums": pa.array([total.tolist()], pa.list_(kinds[kind]))}, schema=pa.schema([("d", pa.int32()), ("i", pa.int32()), ("sums", pa.list_(kinds[kind]))]))

    partials = rows.mapInArrow(partial, f"d int, i int, part int, sums array<{kind}>")
    found = partials.groupBy("d", "i").applyInArrow(add, f"d int, i int, sums array<{kind}>").collect()
    lines: dict[int, list] = {}
    for r in sorted(found, key=lambda r: (r["d"], r["i"])):
        lines.setdefault(r["d"], []).append(r["sums"])
    return {d: np.array(m) for d, m in lines.items()}


def fit(vectors: DataFrame, vector: str = "embedding", components: int = 32, scale: int = 64, offset: int = 0) -> dict[int, Fit]:
    """Learn the whitening of all usable vectors, for each length they have."""
    rows = vectors.where(finite(F.col(vector)) & (F.size(vector) > 0)).select(F.col(vector).alias("v"))
    count = lambda d, x: np.concatenate([[len(x)], x.sum(axis=0)])[None]
    fits = {d: Fit(int(s[0, 0]), s[0, 1:]) for d, s in _summed(rows, count, scale, offset, "long").items()}

    def gram(d: int, x: np.ndarray) -> np.ndarray:
        q = fits[d].rows(x)
        return q.T @ q

    for step in range(PASSES):
        for d, total in _summed(rows, gram, scale, offset, "double").items():
            if not total.any():
                continue  # equal vectors vary in no direction
            n, norm = fits[d].n, np.linalg.norm(total, 2)
            # The later shifts only keep directions without variance from stopping the factorisation.
            shift = (11 * (n * d + d * (d + 1)) / 2 if step == 0 else 4 * d) * EPS * norm
            fits[d].factors.append(np.linalg.cholesky(total + shift * np.eye(d)).T)
    for f in fits.values():
        f.finish(components)

    def white(d: int, x: np.ndarray) -> np.ndarray:
        z = fits[d].deviations(x) / fits[d].n @ fits[d].projection
        return np.vstack([z.sum(axis=0), z.T @ z])

    for d, total in _summed(rows, white, scale, offset, "double").items():
        mean, second = total[0] / fits[d].n, total[1:] / fits[d].n
        fits[d].identity_error = float(np.abs(second - np.outer(mean, mean) - np.eye(len(mean))).max(initial=0.0))
    return fits


def whiten(vectors: DataFrame, vector: str = "embedding", out: str = "whitened", components: int = 32, scale: int = 64, offset: int = 0) -> DataFrame:
    """Add column ``out`` with each vector's whitened components.

    Components become ``floor(scale * x) + offset``, so sums over all vectors are exact.
    ``out`` holds ``n`` (vectors fitted), ``deviation`` (squared length of ``n`` times the centred vector, exact;
    null where it does not fit in 64 bits), ``components`` (``value`` and ``explained`` variance, by falling variance)
    and ``identity_error`` (largest difference between the covariance of all whitened vectors and the identity).

    All vectors are fitted and whitened. Vectors that are null or hold null or non-finite components get
    null; an empty vector gets no components. Vectors of different lengths are fitted apart. Directions without variance
    have no component, so equal vectors get none. Repeated rows count each; other columns stay as they are.
    """
    fits = fit(vectors, vector, components, scale, offset)
    component = pa.struct([("value", pa.float64()), ("explained", pa.float64())])
    kind = pa.struct([("n", pa.int64()), ("deviation", pa.int64()), ("components", pa.list_(component)), ("identity_error", pa.float64())])

    def describe(d: int, x: np.ndarray) -> list[dict]:
        f = fits[d]
        far = f.deviations(x)
        fits_long = (far.astype(float) ** 2).sum(axis=1) < 2.0**63
        squares = (far * far).sum(axis=1)
        values = far / f.n @ f.projection
        explained = f.explained.tolist()
        return [
            {"n": f.n, "deviation": s if ok else None, "components": [{"value": v, "explained": e} for v, e in zip(line, explained)], "identity_error": f.identity_error}
            for s, ok, line in zip(squares.tolist(), fits_long.tolist(), values.tolist())
        ]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable = batch[mark]
            found: list[dict | None] = [None] * len(batch)
            sizes = pc.if_else(usable, pc.list_value_length(batch[vector]), None)
            for d in pc.unique(sizes.drop_null()).to_pylist():
                at = np.flatnonzero(pc.fill_null(pc.equal(sizes, d), False).to_numpy(zero_copy_only=False))
                chosen = batch[vector].take(pa.array(at))
                lines = describe(d, _fixed_point(chosen, scale, offset)) if d else [{"components": []}] * len(at)
                for i, line in zip(at.tolist(), lines):
                    found[i] = line
            columns = [c for name, c in zip(batch.schema.names, batch.columns) if name != mark]
            yield pa.record_batch([*columns, pa.array(found, kind)], names=[*(n for n in batch.schema.names if n != mark), out])

    mark = "usable_" + "_".join(vectors.columns)  # longer than any column's name
    schema = vectors.withColumn(out, F.lit(None).cast("struct<n: bigint, deviation: bigint, components: array<struct<value: double, explained: double>>, identity_error: double>")).schema
    return vectors.withColumn(mark, finite(F.col(vector))).mapInArrow(apply, schema)
