"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products.

Unit vectors are assigned to the nearest centroid, and cosines are computed only
within cells.  The number of cells grows with the table: beyond MOST_CENTROIDS,
what is left of the vectors after taking off their centroid is clustered again,
with one set of finer centroids for all cells, and so on.

A link may cross a cell's border, so a vector also visits the cells whose border
is near.  The end points of a link are at most a chord apart, and in many
dimensions only a small part of a chord points towards any one border: about its
length over the root of the dimensions.  Vectors visit the cells within BORDER
times that distance, which is a few cells however many there are.  An exact search
visits all cells within the whole chord instead, and so finds every link.

Cells are cut into blocks, and each pair of blocks is one small matrix product,
so a cell with most of the rows is spread over many tasks.  A product returns
link counts per vector and a spanning forest of the links, never all pairs.
Equal vectors are compared once and count as often as they occur.
"""

from __future__ import annotations

from math import ceil, log, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuerec.llm.components import connected_components
from venuerec.llm.scratch import Scratch

LINK_COSINE = 0.93
TRAINING_VECTORS = 20_000  # the most rows that k-means is fitted on
CELL_VECTORS = 4_000       # wanted mean number of vectors in a cell
MOST_CENTROIDS = 256       # in one set of centroids
BORDER = 2.0               # how near a border is, in mean lengths of a link's part that points to it
BLOCK_VECTORS = 1_500      # mean number of vectors on each side of a matrix product


def kmeans(vectors: np.ndarray, cells: int, spherical: bool = True, steps: int = 12, seed: int = 7) -> np.ndarray:
    """Centroids of ``cells`` groups of vectors, of unit length if ``spherical``."""
    draw = np.random.default_rng(seed)
    centroids = vectors[draw.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(steps):
        nearest = _nearness(vectors, centroids).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        size = (np.linalg.norm(sums, axis=1) if spherical else np.bincount(nearest, minlength=len(sums)))[:, None]
        centroids = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centroids)
    return np.unique(centroids, axis=0)


def _nearness(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Higher for nearer centroids; differences over the centroids' distance are distances to their border."""
    return vectors @ centroids.T - (centroids**2).sum(axis=1) / 2


def fit_cells(vectors: np.ndarray, cells: int) -> list[np.ndarray]:
    """Sets of centroids that together make at least ``cells`` cells, each set finer than the one before."""
    sets = max(1, ceil(log(cells, MOST_CENTROIDS) - 1e-9))
    found = []
    for _ in range(sets):
        found.append(kmeans(vectors, ceil(cells ** (1 / sets) - 1e-9), spherical=not found))
        vectors = vectors - found[-1][_nearness(vectors, found[-1]).argmax(axis=1)]
    return found


def cells_to_visit(vectors: np.ndarray, centroids: list[np.ndarray], distance: float) -> tuple[np.ndarray, ...]:
    """(row, cell, whether it is the row's home cell) of each cell within ``distance`` of each unit vector."""
    row, cell, home, rest = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), np.ones(len(vectors), bool), vectors
    for own in centroids:
        near = _nearness(rest, own)
        best, every = near.argmax(axis=1), np.arange(len(near))
        apart = np.linalg.norm(own[:, None] - own[None], axis=2)
        visits = near[every, best][:, None] - near <= distance * apart[best] + 1e-9
        at, chosen = visits.nonzero()
        row, cell, home = row[at], cell[at] * len(own) + chosen, home[at] & (chosen == best[at])
        rest = rest[at] - own[chosen]
    return row, cell, home


def _usable(vector: Column) -> Column:
    """Not null, no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(column: pd.Series) -> np.ndarray:
    vectors = np.stack(column.to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # very large components would overflow when squared
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _fit_centroids(vectors: DataFrame, count: int) -> dict[int, list[np.ndarray]]:
    """Centroids for each vector length in a sample of at most TRAINING_VECTORS rows."""
    sample = vectors.orderBy(F.xxhash64("rep")).limit(TRAINING_VECTORS).select("vector").toPandas()
    cells = max(1, ceil(count / CELL_VECTORS))
    return {length: fit_cells(_unit(same), cells)
            for length, same in sample["vector"].groupby(sample["vector"].str.len())}


def _place(centroids: dict[int, list[np.ndarray]], cosine: float, exact: bool):
    """Batches of vectors -> one row per visited cell, with the vector's home cell and all cells it visits."""
    chord = sqrt(max(0.0, 2 - 2 * cosine))

    def place(batches):
        for batch in batches:
            for length, rows in batch.groupby(batch["vector"].str.len(), sort=False):
                distance = chord if exact else chord * min(1.0, BORDER / sqrt(length))
                # A length that the sample did not hold has one cell.
                row, cell, home = cells_to_visit(_unit(rows["vector"]), centroids.get(length, []), distance)
                visited = np.split(cell, np.flatnonzero(np.diff(row)) + 1)
                out = rows.iloc[row].assign(length=length, cell=cell, home=cell[home][row],
                                            visited=[visited[r] for r in row])
                yield out[["rep", "n", "label", "vector", "length", "cell", "home", "visited"]]
    return place


def _link_blocks(cosine: float):
    """One pair of blocks -> (node, other, n_links): counts of links, then forest edges with no count."""
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        visitors, homes = rows[~rows["as_home"]], rows[rows["as_home"]]
        if visitors.empty or homes.empty:
            return pd.DataFrame({"node": [], "other": [], "n_links": []}).astype("int64")
        x, y = visitors["rep"].to_numpy(), homes["rep"].to_numpy()
        linked = _unit(visitors["vector"]) @ _unit(homes["vector"]).T >= cosine
        linked &= x[:, None] != y[None, :]
        counts = linked @ homes["n"].to_numpy().astype(np.float64)
        back = (linked & ~_visits(homes["visited"], visitors["home"])).T @ visitors["n"].to_numpy().astype(np.float64)
        largest = np.iinfo(np.int64).max
        root_x, root_y = x.copy(), y.copy()
        while True:  # spread the smallest id along the links until it stays
            new_y = np.minimum(root_y, np.where(linked, root_x[:, None], largest).min(axis=0))
            new_x = np.minimum(root_x, np.where(linked, new_y[None, :], largest).min(axis=1))
            if (new_x == root_x).all() and (new_y == root_y).all():
                break
            root_x, root_y = new_x, new_y
        node, root = np.concatenate([x, y]), np.concatenate([root_x, root_y])
        apart, counted = node != root, np.concatenate([counts, back]).astype(np.int64)
        own = counted > 0
        return pd.DataFrame({"node": np.concatenate([node[own], node[apart]]),
                             "other": np.concatenate([node[own], root[apart]]),
                             "n_links": np.concatenate([counted[own], np.zeros(apart.sum(), np.int64)])})
    return link


def _visits(visited: pd.Series, cells: pd.Series) -> np.ndarray:
    """Matrix of (cell, row of ``visited``): whether the row visits the cell, where it counts the link itself."""
    names, at = np.unique(cells.to_numpy(), return_inverse=True)
    row, cell = np.repeat(np.arange(len(visited)), visited.str.len()), np.concatenate(visited.to_numpy())
    place = np.minimum(np.searchsorted(names, cell), len(names) - 1)
    found, table = names[place] == cell, np.zeros((len(names), len(visited)), bool)
    table[place[found], row[found]] = True
    return table[at]


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           label_column: str = "label", cosine: float = LINK_COSINE,
                           exact: bool = False) -> DataFrame:
    """(id, n_links, component_id, kept): one row per input row.

    Vectors of one length and one non-null label are linked when their cosine in
    double precision is at least ``cosine``.  No other pair is ever linked; a few
    linked pairs at the borders of cells may be missed unless ``exact`` is set, which
    compares each vector with a large part of the table.  ``n_links`` counts a row's direct
    partners, copies included; ``component_id`` is the smallest id reachable by
    links, and ``kept`` marks the row whose id it is.  Vectors that are null,
    empty, all zero or hold a null or non-finite component, rows without a label
    and rows without an id link with nothing.  Other columns are left out.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(label_column).alias("label"),
                          F.col(vector_column).alias("vector"))
    usable = _usable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull()
    distinct = scratch.write(rows.where(usable).groupBy("label", "vector")
                             .agg(F.min("id").alias("rep"), F.count("*").alias("n")))
    count = distinct.count()
    schema = distinct.select("rep", "n", "label", "vector", F.lit(0).alias("length"),
                             *(F.lit(0).cast("bigint").alias(name) for name in ("cell", "home")),
                             F.array(F.lit(0).cast("bigint")).alias("visited")).schema
    placed = scratch.write(distinct.select("rep", "n", "label", "vector")
                           .mapInPandas(_place(_fit_centroids(distinct, count), cosine, exact), schema))

    cell = ["label", "length", "cell"]
    sizes = placed.groupBy(*cell).agg(
        F.ceil(F.count_if(F.col("home") == F.col("cell")) / BLOCK_VECTORS).cast("int").alias("home_blocks"),
        F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("visitor_blocks")).where("home_blocks > 0")
    sized = placed.join(sizes, cell)
    block = F.xxhash64("rep")
    columns = [*cell, "rep", "n", "vector", "home", "visited"]
    homes = sized.where("home = cell").select(*columns, F.lit(True).alias("as_home"),
                                       F.pmod(block, "home_blocks").cast("int").alias("i"),
                                       F.explode(F.sequence(F.lit(0), F.col("visitor_blocks") - 1)).alias("j"))
    visitors = sized.select(*columns, F.lit(False).alias("as_home"),
                            F.explode(F.sequence(F.lit(0), F.col("home_blocks") - 1)).alias("i"),
                            F.pmod(block, "visitor_blocks").cast("int").alias("j"))
    found = scratch.write(homes.unionByName(visitors).groupBy(*cell, "i", "j")
                          .applyInPandas(_link_blocks(cosine), "node bigint, other bigint, n_links bigint"))

    links = found.groupBy(F.col("node").alias("rep")).agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found.where("node != other").select("node", "other"))
    named = (distinct.join(links, "rep", "left").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
             .select("label", "vector", (F.coalesce("n_links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                     F.coalesce("component", "rep").alias("component")))
    component = F.coalesce("component", "id")
    keyed = rows.withColumn("usable", usable)
    return (keyed.where("usable").join(named, ["label", "vector"])
            .unionByName(keyed.where("not usable"), allowMissingColumns=True)
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")))
