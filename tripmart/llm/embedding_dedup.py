"""Near-duplicate embeddings by an exact metric range join.

Equal vectors of a group count as one, and all vectors are scaled to length 1, so
that a cosine becomes a distance.  Pivots drawn from the vectors divide a large
group into cells, each with the vectors nearest to its pivot.  The triangle
inequality, in the sharper form that holds for straight-line distance, says which
vectors of other cells can lie within reach of a cell; only those visit it.  Then
the cells are joined independently.

The core of a cell are the vectors within half the reach of its pivot.  Any two of
them are close enough, and so is any visitor that near to the pivot, whatever their
number.  So a large group of near copies is counted, not compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import stored, tiled
from tripmart.llm.components import components

#: Vectors that a cell should hold, and that meet in one tile of a large cell.
CELL = 4_096
#: Most pivots, whatever the number of vectors; they are sent to every task.
MOST_PIVOTS = 4_096
#: More than any rounding error of a distance.
SLACK = 1e-6
SPACE = ["label", "size"]

Pivots = dict[tuple, np.ndarray]


def _pivots(classes: DataFrame, reach: float, cell: int) -> Pivots:
    """Vectors of each large group, drawn by hash, none within half the reach of another."""
    sizes = classes.groupBy(SPACE).agg(F.count("*").alias("n"))
    share = max(cell, (sizes.agg(F.sum("n")).first()[0] or 0) // MOST_PIVOTS + 1)
    large = sizes.filter(F.col("n") > share)
    chance = F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) / (1 << 30)
    drawn = classes.join(large, SPACE).filter(chance < 1 / F.lit(share)).select(*SPACE, "vector").toPandas()
    pivots: Pivots = {}
    for space, rows in drawn.groupby(SPACE):
        chosen = np.zeros((0, space[1]))
        for vector in np.stack(rows["vector"].to_numpy()):
            if not len(chosen) or (chosen @ vector).max() < 1 - reach**2 / 8:
                chosen = np.vstack([chosen, vector])
        pivots[space] = chosen
    return pivots


def _placed(classes: DataFrame, pivots: Pivots, reach: float) -> DataFrame:
    """Each vector with its cell, the cores that lie wholly within its reach, and the rooms it enters.

    A cell has two rooms, 2 * cell for its core and 2 * cell + 1 for the rest.
    A pair from two cells meets in the cell with the smaller number.
    """

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for space, rows in batch.groupby(SPACE):
                held = pivots.get(space)
                if held is None:
                    entered = [[{"room": 1, "held": True, "asks": True}]] * len(rows)
                    yield rows.assign(cell=0, core=False, whole=[[]] * len(rows), entered=entered)
                    continue
                squares = np.maximum(2 - 2 * np.stack(rows["vector"].to_numpy()) @ held.T, 0)
                away, cells = np.sqrt(squares), squares.argmin(axis=1)
                every, row = np.arange(len(held)), np.arange(len(rows))
                core = away[row, cells] <= reach / 2 - SLACK
                between = np.sqrt(np.maximum(2 - 2 * held @ held.T, 1e-18))[cells]
                earlier, own = every < cells[:, None], every == cells[:, None]
                # Distance to the plane halfway between the two pivots.
                beside = earlier & ((squares - squares[row, cells][:, None]) / (2 * between) <= reach + SLACK)
                whole = earlier & (away <= reach / 2 - SLACK)
                asked = (earlier | own & ~core[:, None]) & ~whole & (away <= 1.5 * reach + SLACK)
                entered = [
                    [{"room": 2 * int(cell) + (not inner), "held": True, "asks": not inner}]
                    + [{"room": 2 * c, "held": False, "asks": True} for c in np.flatnonzero(cores).tolist()]
                    + [{"room": 2 * c + 1, "held": False, "asks": True} for c in np.flatnonzero(rest).tolist()]
                    for cell, inner, cores, rest in zip(cells, core.tolist(), asked, beside, strict=True)
                ]
                yield rows.assign(cell=cells, core=core, whole=[np.flatnonzero(w).tolist() for w in whole], entered=entered)

    schema = "cell int, core boolean, whole array<int>, entered array<struct<room:int,held:boolean,asks:boolean>>"
    known = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in classes.schema)
    return stored(classes.mapInPandas(place, f"{known}, {schema}"), "placed-vectors")


def _compare(cosine: float):
    """Links of each vector in one tile, and another vector that it hangs together with."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        held, asking = rows[rows["held_here"]], rows[rows["asks_here"]]
        if held.empty or asking.empty:
            return pd.DataFrame({"node": [], "links": [], "other": []})
        vectors, wanted = np.stack(held["vector"].to_numpy()), np.stack(asking["vector"].to_numpy())
        nodes, places = np.unique(np.concatenate([held["node"], asking["node"]]), return_inverse=True)
        at, by = places[: len(held)], places[len(held) :]
        copies, visits = held["copies"].to_numpy(), ~asking["held"].to_numpy()
        weight = np.where(visits, asking["copies"], 0)
        links, groups = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        for start in range(0, len(asking), 512):
            strip = slice(start, start + 512)
            near = (wanted[strip] @ vectors.T >= cosine) & (by[strip, None] != at)
            links[by[strip]] += near @ copies
            links[at] += weight[strip] @ near
            for i in np.flatnonzero(near.any(axis=1)):
                joined = np.append(groups[at[near[i]]], groups[by[start + i]])
                if joined.min() != joined.max():
                    groups[np.isin(groups, joined)] = joined.min()
        found = links > 0
        return pd.DataFrame({"node": nodes[found], "links": links[found], "other": nodes[groups[found]]})

    return run


def similar_vectors(
    vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label", cell: int = CELL
) -> DataFrame:
    """Link vectors of one group whose cosine is at least ``cosine``, which must be above 0.

    Returns, for each input row, id_col, n_links (other rows linked directly),
    component_id (the smallest id that links lead to) and kept (whether the row has
    that id).  Rows without a group, and vectors that are null, empty, zero or hold
    null or non-finite components, link with nothing.  Vectors of different size never
    link.  Repeated rows are rows of their own.  Rows without an id link with nothing.
    """
    reach = sqrt(2 - 2 * cosine)
    vector = F.col(vector_col).cast("array<double>")
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < float("inf"))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(group_col).alias("label"), vector.alias("raw"), norm.alias("norm"))
    rows = rows.withColumn("vector", F.when(usable, F.transform("raw", lambda x: x / F.col("norm")))).select("id", "label", "vector")

    classes = rows.filter("vector is not null").groupBy("label", "vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    numbers = {"node": F.monotonically_increasing_id(), "size": F.size("vector")}
    classes = stored(classes.withColumns(numbers), "different-vectors")
    placed = _placed(classes, _pivots(classes, reach, cell), reach)

    cores = placed.filter("core").groupBy(*SPACE, "cell").agg(F.sum("copies").alias("in_core"), F.min("node").alias("first"))
    near_core = placed.select("node", "copies", *SPACE, F.explode("whole").alias("cell")).join(cores, [*SPACE, "cell"])
    visitors = near_core.groupBy(*SPACE, "cell").agg(F.sum("copies").alias("visitors"))
    members = placed.filter("core").select("node", "copies", *SPACE, "cell").join(cores, [*SPACE, "cell"])
    members = members.join(visitors, [*SPACE, "cell"], "left")
    rooms = placed.select("node", "copies", "vector", *SPACE, F.explode("entered").alias("e")).select("*", "e.*").drop("e")
    tiles = tiled(rooms, [*SPACE, "room"], "node", cell).groupBy(*SPACE, "room", "line", "column")
    found = (
        tiles.applyInPandas(_compare(cosine), "node long, links long, other long")
        .unionByName(near_core.select("node", F.col("in_core").alias("links"), F.col("first").alias("other")))
        .unionByName(
            members.select(
                "node", (F.col("in_core") - F.col("copies") + F.coalesce("visitors", F.lit(0))).alias("links"), F.col("first").alias("other")
            )
        )
    )
    found = stored(found, "vector-links")
    groups = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = groups.join(classes.select("node", "first_id"), "node")
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = groups.join(names, "component").select("node", "component_id")
    labelled = classes.join(links, "node", "left").join(groups, "node", "left").select(
        "label",
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "first_id").alias("component_id"),
    )
    result = rows.join(labelled, ["label", "vector"], "left")
    component = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def group_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label that point nearly the same way, as linked groups."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
