"""Whitening of embeddings: equal variance in every direction, and no correlation between them.

The directions come from a Golub-Kahan-Lanczos bidiagonalisation of the
centred vectors X.  Each step multiplies X by one vector and the transposed X by
the result, in one distributed pass, and makes both orthogonal to all earlier
ones.  The left vectors are as long as the table, but each is X times a short
vector, so only short vectors reach the driver.  After as many steps as there are
dimensions, the singular values of the small bidiagonal matrix are those of X,
repeated ones included.

Entries are put on a grid first.  That makes sums exact whatever the order of
the rows, and vectors that are equal on the grid are fitted once, so that a
vector with many copies doesn't pull the directions towards itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from burstwatch.workspace import save_table

#: Grid steps for one unit of an entry, and where zero lies.
STEPS, ORIGIN = 64, 1_000_000
COMPONENTS = 16
#: Vectors in one block of the fitted table.
_BLOCK_ROWS = 4096
#: Partial sums that the driver takes at once.
_PARTS = 1000
#: Entries beyond this have no exact place on the grid.
_LARGEST = 2.0**46
#: Directions whose deviation is a smaller share of the largest one hold only rounding errors.
_FLAT = 1e-10
#: Products that are a smaller share of the largest one count as zero.
_NOTHING = 1e-12


@dataclass(frozen=True)
class Whitening:
    """Centre and directions of a set of distinct grid vectors.

    `components` has one unit vector per row, by falling `variances`; `explained`
    is their share of the whole variance.  `identity_error` is the largest entry
    of the whitened vectors' covariance minus the identity, measured over all of them.
    """

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as whole grid steps and what is left of it, so that subtracting it rounds only once."""
        whole = [total // self.n for total in self.sums]
        rest = [(total - self.n * step) / self.n for total, step in zip(self.sums, whole, strict=True)]
        return np.array(whole, np.int64), np.array(rest)


def on_grid(vector_col: str = "embedding") -> Column:
    """The vector in whole grid steps; null if it is null or empty, or has an entry that is null, not finite or over 2**46."""
    usable = F.forall(vector_col, lambda c: F.coalesce(F.abs(c.cast("double")) <= _LARGEST, F.lit(False)))
    steps = F.transform(vector_col, lambda c: F.floor(c.cast("double") * STEPS) + ORIGIN)
    return F.when(usable & (F.size(vector_col) > 0), steps)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _as_blocks(width: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(0), width)
            blocks = [rows[at : at + _BLOCK_ROWS].tobytes() for at in range(0, len(rows), _BLOCK_ROWS)]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], ["block"])

    return pack


def _adding(part: Callable[[pa.BinaryScalar], np.ndarray], size: int, number: type):
    """A task that adds up `part` of every value of its one column."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, number)
        for batch in batches:
            for value in batch.column(0):
                total += part(value.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["part"])

    return add


def _total(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int, size: int, number: type = np.float64) -> np.ndarray:
    """The sum over all blocks of `part(block)`, an array of `size` numbers.

    Each task sends the sum of its blocks.  Those of very many tasks are added up
    by one more task, so that the driver never gets more than `_PARTS` of them.
    """
    sums = blocks.mapInArrow(_adding(lambda block: part(np.frombuffer(block, np.int64).reshape(-1, width)), size, number), "part binary")
    if blocks.rdd.getNumPartitions() > _PARTS:
        sums = sums.repartition(1).mapInArrow(_adding(lambda value: np.frombuffer(value, number), size, number), "part binary")
    return np.sum([np.frombuffer(row.part, number) for row in sums.collect()], 0, number)


def fit(rows: DataFrame, vector_col: str = "embedding", n_components: int = COMPONENTS, seed: int = 1) -> Whitening | None:
    """Learn a whitening from the distinct grid vectors of `rows`; None if there are none.

    Vectors must agree in length: the most frequent length counts (the larger of
    two equally frequent ones) and others are left out.  Directions without any
    variance are left out too, so there can be fewer than `n_components`.
    """
    steps = rows.select(on_grid(vector_col).alias("steps")).where("steps is not null")
    lengths = steps.groupBy(F.size("steps").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None:
        return None
    width = lengths["width"]
    distinct = steps.where(F.size("steps") == width).distinct()
    blocks = save_table(distinct.mapInArrow(_as_blocks(width), "block binary"), "whitening").persist()
    try:
        n, *sums = _total(blocks, lambda x: np.append(len(x), x.sum(0)), width, width + 1, np.int64).tolist()
        bare = Whitening(n, sums, np.zeros((0, width)), np.zeros(0), np.zeros(0), 0.0)
        whole, rest = bare.centre

        def both_products(vector: np.ndarray) -> tuple[float, np.ndarray]:
            """The squared length of X times `vector`, and the transposed X times the same product."""

            def part(x: np.ndarray) -> np.ndarray:
                centred = x - whole - rest
                along = centred @ vector
                return np.append(along @ along, along @ centred)

            products = _total(blocks, part, width, width + 1)
            return products[0], products[1:]

        bidiagonal, right = bidiagonalise(both_products, width, seed)
        _, deviations, turned = np.linalg.svd(bidiagonal)
        kept = int((deviations > _FLAT * deviations[0]).sum())
        count = min(kept, n_components)
        components, variances = (turned @ right)[:count], deviations[:count] ** 2 / n
        components /= np.linalg.norm(components, axis=1, keepdims=True)

        def covariance(x: np.ndarray) -> np.ndarray:
            white = (x - whole - rest) @ components.T / np.sqrt(variances)
            return (white.T @ white).ravel()

        error = 0.0
        if count:
            error = float(np.abs(_total(blocks, covariance, width, count**2).reshape(count, count) / n - np.eye(count)).max())
        return Whitening(n, sums, components, variances, deviations[:count] ** 2 / max((deviations**2).sum(), 1e-300), error)
    finally:
        blocks.unpersist()


def bidiagonalise(both_products: Callable[[np.ndarray], tuple[float, np.ndarray]], width: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """An upper bidiagonal B and orthonormal rows V with X = U B V for some orthonormal columns U.

    `both_products(w)` gives the squared length of y = X w, and the transposed X times y.
    """
    random = np.random.default_rng(seed)
    right = np.zeros((width, width))
    #: Column j of U is X times row j of `made_by`; `back` has the transposed X times each column.
    made_by, back = np.zeros((width, width)), np.zeros((width, width))
    bidiagonal = np.zeros((width, width))
    vector, largest = random.standard_normal(width), 0.0
    vector /= np.linalg.norm(vector)
    for step in range(width):
        right[step] = vector
        source = vector.copy()
        for _ in range(2):  # the second time removes what rounding left
            source -= (back[:step] @ source) @ made_by[:step]
        for _ in range(4):
            square, product = both_products(source)
            length = np.sqrt(max(square, 0.0))
            largest = max(largest, length)
            # A short product can hold rounding errors along earlier columns; then it is formed again without them.
            along = made_by[:step] @ product
            if length <= _NOTHING * largest or np.abs(along).max(initial=0) <= 1e-12 * length:
                break
            source -= along @ made_by[:step]
        following = np.zeros(width)
        if length > _NOTHING * largest:
            bidiagonal[step, step] = length
            made_by[step], back[step] = source / length, product / length
            following = back[step] - length * vector
        if step + 1 == width:
            break
        for _ in range(2):
            following -= (right[: step + 1] @ following) @ right[: step + 1]
        length = np.linalg.norm(following)
        if length > _NOTHING * largest:
            bidiagonal[step, step + 1] = length
        else:  # everything reachable from here is done: go on in any new direction
            following = random.standard_normal(width)
            for _ in range(2):
                following -= (right[: step + 1] @ following) @ right[: step + 1]
            length = np.linalg.norm(following)
        vector = following / length
    return bidiagonal, right


def whiten(rows: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """Add `whitened`, one value for each component, and `deviation`.

    `deviation` is the sum over all dimensions of (n x - S) squared, for a grid vector
    x and the fitted vectors' number n and sum S: the squared distance from the
    mean, times n squared, as a whole number.  Both are null for vectors without a
    place on the grid or of another length than the model's, and `deviation` also if it is over
    2**63 - 1.  Columns of these names are replaced, all others stay.
    """
    width, (whole, rest) = len(model.sums), model.centre
    left = np.array([total - model.n * int(step) for total, step in zip(model.sums, whole, strict=True)], np.int64)
    scaled = model.components.T / np.sqrt(model.variances)
    rows = rows.drop("whitened", "deviation")
    names = rows.columns
    place = next(name for name in map("steps{}".format, range(len(names) + 1)) if name not in names)
    steps = rows.withColumn(place, on_grid(vector_col))
    steps = steps.withColumn(place, F.when(F.size(place) == width, F.col(place)))
    added = [StructField("whitened", ArrayType(DoubleType())), StructField("deviation", LongType())]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable = batch.column(place).is_valid()
            x = _matrix(batch.column(place).filter(usable), width) - whole
            white = (x - rest) @ scaled
            exact = _squares(x, model.n, left)
            at = np.cumsum(usable.to_numpy(zero_copy_only=False)) - 1
            index = pa.array(at, mask=~usable.to_numpy(zero_copy_only=False))
            ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), lists.take(index), pa.array(exact, pa.int64()).take(index)],
                [*names, "whitened", "deviation"],
            )

    return steps.mapInArrow(project, StructType([*rows.schema.fields, *added]))


def _squares(x: np.ndarray, n: int, left: np.ndarray) -> np.ndarray | list[int | None]:
    """The sum of (n x - left) squared for each row, exactly; None where it is no 64-bit number."""
    largest = n * int(np.abs(x).max(initial=0)) + int(np.abs(left).max(initial=0))
    if largest**2 * x.shape[1] < 2**63:
        return ((n * x - left) ** 2).sum(1)
    exact = ((n * x.astype(object) - left.astype(object)) ** 2).sum(1)
    return [int(value) if value < 2**63 else None for value in exact]
