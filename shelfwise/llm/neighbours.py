"""Near-duplicate vectors, found with an inverted multi-index.

Two small codebooks, one for each half of the vectors, form a grid of cells. A
vector is filed in the cell of its two nearest codewords and looks for near
copies in the nearest cells: a multi-sequence traversal walks both lists of codewords, sorted by distance,
and visits one cell after the other in order of their sum, until the target recall is
reached. Whatever is met there is verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import components
from shelfwise.llm.similarity import spanning
from shelfwise.llm.storage import stored
from shelfwise.llm.topk import finite, matrix

#: Vectors filed in a grid row, and vectors looking there, that meet in one task.
FILED, LOOKING = 4096, 8192


@dataclass(frozen=True)
class Grid:
    """``halves[h]`` are the codewords of half h; a cell is visited if it costs at most ``slack`` more than the nearest."""

    halves: tuple[np.ndarray, np.ndarray]
    slack: float

    def costs(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distance of each vector's halves to the codewords, above that of the nearest."""
        middle = self.halves[0].shape[1]
        result = []
        for words, part in zip(self.halves, (vectors[:, :middle], vectors[:, middle:])):
            cost = (part * part).sum(axis=1)[:, None] - 2 * part @ words.T + (words * words).sum(axis=1)
            result.append(cost - cost.min(axis=1)[:, None])
        return result[0], result[1]

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cells that vectors visit, nearest first, as the places of the vectors and the cells' numbers.

        The first entries are the vectors' own cells, in order. Each line of the grid offers its nearest cell
        not yet visited, and the cheapest offer is taken while it costs no more than ``slack``.
        """
        costs = self.costs(vectors)
        near, far = (np.argsort(c, axis=1) for c in costs)
        down, across = (np.take_along_axis(c, o, axis=1) for c, o in zip(costs, (near, far)))
        down = down[:, : int((down <= self.slack).sum(axis=1).max(initial=1))]
        across = np.pad(across, ((0, 0), (0, 1)), constant_values=np.inf)
        offers, taken, at = down.copy(), np.zeros(down.shape, np.int64), np.arange(len(vectors))
        places, cells = [], []
        while len(at):
            line, each = offers.argmin(axis=1), np.arange(len(at))
            going = offers[each, line] <= self.slack
            if not going.all():
                offers, taken, at, line = offers[going], taken[going], at[going], line[going]
                each = np.arange(len(at))
            column = taken[each, line]
            places.append(at)
            cells.append(near[at, line] * costs[1].shape[1] + far[at, column])
            taken[each, line] += 1
            offers[each, line] = down[at, line] + across[at, column + 1]
        return np.concatenate([*places, at]), np.concatenate([*cells, at])


def codewords(vectors: np.ndarray, count: int, rng: np.random.Generator, steps: int = 8) -> np.ndarray:
    """K-means centres."""
    words = vectors[rng.choice(len(vectors), count, replace=False)].copy()
    for _ in range(steps):
        near = ((words * words).sum(axis=1) - 2 * vectors @ words.T).argmin(axis=1)
        for i in np.unique(near):
            words[i] = vectors[near == i].mean(axis=0)
    return words


def fit(sample: np.ndarray, count: int, least_cosine: float, recall: float) -> Grid:
    """Codebooks from unit vectors, and the slack with which ``recall`` of all links are found.

    The slack is read off made-up partners of the sample vectors, turned away in random
    directions by the largest angle that still counts as a link.
    """
    rng = np.random.default_rng(5)
    count, middle = min(count, len(sample)), sample.shape[1] // 2
    grid = Grid((codewords(sample[:, :middle], count, rng), codewords(sample[:, middle:], count, rng)), 0.0)
    away = rng.normal(size=sample.shape)
    away -= (away * sample).sum(axis=1)[:, None] * sample
    away /= np.maximum(np.linalg.norm(away, axis=1), 1e-12)[:, None]
    partner = least_cosine * sample + (1 - least_cosine**2) ** 0.5 * away
    (a, b), (c, d) = grid.costs(sample), grid.costs(partner)
    at = np.arange(len(sample))
    needed = a[at, c.argmin(axis=1)] + b[at, d.argmin(axis=1)]
    return Grid(grid.halves, float(np.quantile(needed, recall)) + 1e-9)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def link_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.93,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    recall: float = 0.999,
    sample: int = 20_000,
    per_cell: int = 64,
) -> DataFrame:
    """Group vectors of the same label whose cosine is at least ``least_cosine``.

    Returns ``(key, n_links, component_id, kept)`` for every row: how many other rows are
    linked with it, the smallest integer key reachable over links, and whether that is its own.
    Vectors that are null, zero or hold null or non-finite components, and rows without a label,
    or a key are linked with nothing; vectors of different lengths do not meet. Rows that share a key are one
    node: their links add up, and they are not linked with each other. No pair below the limit is linked.
    About ``recall`` of the pairs right at the limit are found, and more of the closer ones.
    Codebooks are fitted on at most about ``sample`` vectors; every vector is indexed.
    """
    spark = vectors.sparkSession
    some = F.exists(F.col(vector), lambda x: x != 0)
    every = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.transform(F.col(vector), lambda x: x.cast("double")).alias("v"), (finite(F.col(vector)) & F.coalesce(some, F.lit(False))).alias("valid"))
    usable = every.where("valid and label is not null and id is not null").select("id", "label", "v", F.size("v").alias("d"))
    empty = every.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    sizes = {r["d"]: r["n"] for r in usable.groupBy("d").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return empty
    chance = min(1.0, sample / sum(sizes.values()))
    drawn = usable.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) <= chance * 1_000_003).select("d", "v").toPandas()
    grids = {}
    for d, n in sizes.items():
        own = drawn["v"][drawn["d"] == d]
        own = unit(np.stack(own.to_list())) if len(own) else np.eye(d)
        grids[d] = fit(own, max(2, round((n / per_cell) ** 0.5)), least_cosine, recall)
    shared = spark.sparkContext.broadcast(grids)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for d in np.unique(batch["d"].to_numpy()).tolist():
                rows = batch.filter(pa.array(batch["d"].to_numpy() == d))
                for start in range(0, len(rows), 2048):
                    part = rows.slice(start, 2048)
                    places, cells = shared.value[d].visits(unit(matrix(part["v"])))
                    own, width = cells[: len(part)], len(shared.value[d].halves[1])
                    # Of two cells the lower one's vectors look into the other, so no pair is met twice.
                    ahead = cells >= own[places]
                    order = np.lexsort((cells[ahead], places[ahead]))
                    places, cells = places[ahead][order], cells[ahead][order]
                    bounds = np.searchsorted(places, np.arange(len(part) + 1)).astype(np.int32)
                    columns = [*part.columns, pa.array(own), pa.array(own // width), pa.ListArray.from_arrays(bounds, cells)]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "label", "v", "d", "cell", "line", "visits"])

    kind = usable.schema["label"].dataType.simpleString()
    filed = stored(usable.mapInArrow(file, f"id long, label {kind}, v array<double>, d int, cell long, line long, visits array<long>"), "filed-vectors")

    place = ["label", "d", "line"]
    widths = F.create_map(*[F.lit(x) for d, grid in grids.items() for x in (d, len(grid.halves[1]))])
    lines = F.array_distinct(F.transform("visits", lambda c: F.floor(c / widths[F.col("d")])))
    looking = filed.withColumn("line", F.explode(lines)).withColumn("looks", F.lit(True))
    resident = filed.withColumn("visits", F.lit(None).cast("array<long>")).withColumn("looks", F.lit(False))
    counts = looking.groupBy(*place).agg(F.ceil(F.count("*") / LOOKING).cast("int").alias("down"))
    counts = counts.join(resident.groupBy(*place).agg(F.ceil(F.count("*") / FILED).cast("int").alias("across")), place)
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    looking = looking.join(counts, place).withColumn("y", own("down")).withColumn("x", each("across"))
    resident = resident.join(counts, place).withColumn("x", own("across")).withColumn("y", each("down"))

    def meet(_: tuple, rows: pa.Table) -> pa.Table:
        looks = rows["looks"].to_numpy()
        asks, here = (rows.filter(pa.array(m)) for m in (looks, ~looks))
        (u, ids, cells), (v, their_ids, their_cells) = ((unit(matrix(t["v"])), t["id"].to_numpy(), t["cell"].to_numpy()) for t in (asks, here))
        visitor = np.repeat(np.arange(len(asks)), pc.list_value_length(asks["visits"]).to_numpy())
        visited = pc.list_flatten(asks["visits"]).to_numpy()
        order = np.argsort(visited, kind="stable")
        visitor, visited = visitor[order], visited[order]
        a, b = [], []
        for cell in np.unique(their_cells).tolist():
            r, q = np.flatnonzero(their_cells == cell), visitor[slice(*np.searchsorted(visited, [cell, cell + 1]))]
            i, j = np.nonzero(u[q] @ v[r].T >= least_cosine)
            i, j = q[i], r[j]
            keep = np.where(cells[i] == cell, ids[i] > their_ids[j], ids[i] != their_ids[j])
            a.append(ids[i[keep]])
            b.append(their_ids[j[keep]])
        names, at = np.unique(np.concatenate([*a, *b]) if a else np.zeros(0, np.int64), return_inverse=True)
        half = len(at) // 2
        label_ = spanning(len(names), at[:half], at[half:])
        return pa.table({"id": names, "n": np.bincount(at, minlength=len(names)), "low": names[label_]})

    found = looking.unionByName(resident).groupBy(*place, "x", "y").applyInArrow(meet, "id long, n long, low long")
    found = stored(found, "vector-links")
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    result = every.select("id").join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
    component = F.coalesce("component", "id")
    return result.select(F.col("id").alias(key), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
