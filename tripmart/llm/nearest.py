"""Nearest neighbours by multiprobe hashing with p-stable projections.

A table cuts space into cells: each vector is projected on a few random lines and
each projection is rounded down to a cell width.  The index holds every vector once
per table, under its cell.  The search has two passes, both joins on the cell:

1. A query looks into its own cells.  Its k-th best find there says how far away a
   better one can be at most.
2. From that distance follows how likely a better one lies in each cell nearby.  The
   query visits cells in that order until they hold nearly all of the chance, so it
   sees few cells where its neighbours are close and many where they are not.

The vectors found in any table are ranked by their exact inner product.  A query that
still has fewer than k is compared with all vectors.

Vectors are scaled and get one more component, so that the largest inner product
becomes the smallest distance.  This is done apart for each range of similar
lengths, as a few long vectors would otherwise press all others into one cell.  The
number of lines grows with the logarithm of the vectors in a range.
"""

from __future__ import annotations

from math import erf

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tripmart.llm.common import stored, tiled

TABLES, CELL = 2, 3.0
#: Chance with which a query meets each of its neighbours in at least one table.
SUCCESS = 0.96
#: Vectors that an average cell holds at most, if they were spread evenly.
CELL_ROWS = 1_000
#: Vectors and queries that are compared at once; larger cells are split.
TILE_ROWS = 2_048
ROOM = ["size", "halvings", "cell"]

_normal = np.vectorize(lambda x: (1 + erf(x / 2**0.5)) / 2, otypes=[float])


def _likeliest(chances: np.ndarray, share: float) -> np.ndarray:
    """Places of the largest chances, in falling order, that together make ``share``."""
    order = np.argsort(-chances, kind="stable")
    return order[: np.searchsorted(np.cumsum(chances[order]), share) + 1]


def visited_cells(vectors: np.ndarray, reach: np.ndarray, lines: int) -> list[np.ndarray]:
    """Cells of all tables in which a vector at distance ``reach`` may lie, likeliest first.

    With a reach of 0 these are the cells that hold the vectors themselves.
    """
    if not lines:
        return [np.zeros(1, np.int64)] * len(vectors)
    wanted = 1 - (1 - SUCCESS) ** (1 / TABLES)
    steps = np.arange(-3, 5)
    cells: list[list[np.ndarray]] = [[] for _ in vectors]
    for table in range(TABLES):
        rng = np.random.default_rng([table, lines, vectors.shape[1]])
        at = vectors @ rng.standard_normal((vectors.shape[1], lines)) / CELL + rng.random(lines)
        radix = rng.integers(1, 2**62, lines) | 1
        home = np.floor(at).astype(np.int64)
        own = home @ radix
        far = np.flatnonzero(reach > 0)
        borders = (home[far] - at[far])[:, :, None] + steps
        chances = np.diff(_normal(borders * CELL / reach[far][:, None, None]), axis=2) if len(far) else borders
        for i in np.flatnonzero(reach <= 0):
            cells[i].append(own[i : i + 1])
        for i, of_lines in zip(far, chances):
            cell, chance = own[i : i + 1], np.ones(1)
            for step, of_line in zip(radix, of_lines):
                chance = np.outer(chance, of_line).ravel()
                cell = np.add.outer(cell, steps[:-1] * step).ravel()
                kept = _likeliest(chance, chance.sum() - (1 - wanted) / (4 * lines))
                cell, chance = cell[kept], chance[kept]
            cells[i].append(cell[_likeliest(chance, wanted)])
    return [np.concatenate(of_tables) for of_tables in cells]


@F.pandas_udf(ArrayType(LongType()))
def _cells(vector: pd.Series, longest: pd.Series, lines: pd.Series, reach: pd.Series) -> pd.Series:
    result: list[np.ndarray | None] = [None] * len(vector)
    for (n, _), rows in lines.groupby([lines, vector.map(len)]).indices.items():
        scaled = np.stack(vector.iloc[rows].to_numpy()).astype(np.float64) / longest.to_numpy()[rows][:, None]
        rest = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0))
        found = visited_cells(np.concatenate([scaled, rest], axis=1), reach.to_numpy()[rows], n)
        for row, cells in zip(rows, found):
            result[row] = cells
    return pd.Series(result, dtype=object)


def _best_of_tile(k: int):
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        asking, vectors = rows[rows["asks_here"]], rows[rows["held_here"]].sort_values("id")
        if asking.empty or vectors.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        wanted, held = (np.stack(x["vector"].to_numpy()).astype(np.float64) for x in (asking, vectors))
        query_ids, vec_ids = asking["id"].to_numpy(), vectors["id"].to_numpy()
        scores = np.where(query_ids[:, None] == vec_ids, -np.inf, wanted @ held.T)
        firsts = np.unique(vec_ids, return_index=True)[1]
        of_ids = scores if len(firsts) == len(held) else np.maximum.reduceat(scores, firsts, axis=1)
        place = min(k, len(firsts)) - 1
        last = -np.partition(-of_ids, place, axis=1)[:, place]
        last = np.fmax(last, asking["worst"].to_numpy(np.float64))
        # A little more than k, as equal vectors may differ in the last bit here.
        slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(last), last, 0)))
        row, at = np.nonzero(np.isfinite(scores) & (scores >= (last - slack)[:, None]))
        exact = (wanted[row] * held[at]).sum(axis=1)
        result = pd.DataFrame({"query_id": query_ids[row], "vec_id": vec_ids[at], "score": exact})
        result = result.sort_values(["score", "vec_id"], ascending=[False, True]).drop_duplicates(["query_id", "vec_id"])
        return result.groupby("query_id").head(k)

    return search


def _usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Different pairs of id and vector, with the vector's size and length (norm)."""
    squares = F.aggregate(vector_col, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.sqrt(squares).alias("norm"))
    rows = rows.filter("id is not null and norm > 0 and norm < double('infinity') and not isnan(norm)")
    return rows.distinct().withColumn("size", F.size("vector"))


def build_index(vectors: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Store the vectors with their cells, and the ranges of similar length.

    Of equal vectors those with the ``k`` + 1 smallest ids are held: ties go to the
    smaller id, so no search for ``k`` neighbours returns another.
    """
    order = Window.partitionBy("vector").orderBy("id")
    held = _usable(vectors, id_col, vector_col).withColumn("copy", F.row_number().over(order)).filter(F.col("copy") <= k + 1)
    held = stored(held.drop("copy"), "vectors")
    longest = held.groupBy("size").agg(F.max("norm").alias("top"))
    held = held.join(longest, "size").withColumn("halvings", F.floor(F.log2(F.col("top") / F.col("norm"))).cast("int")).drop("top")
    lines = F.greatest(F.lit(0), F.ceil(F.log2(F.count("*") / F.lit(CELL_ROWS)))).cast("int")
    ranges = stored(held.groupBy("size", "halvings").agg(F.max("norm").alias("longest"), lines.alias("lines")), "length-ranges")
    placed = held.join(ranges, ["size", "halvings"]).withColumn("cells", _cells("vector", "longest", "lines", F.lit(0.0)))
    return stored(placed.select("id", "vector", "size", "halvings", "cells"), "vector-index"), ranges


def visits(asked: DataFrame, ranges: DataFrame) -> DataFrame:
    """Cells that each query visits in every range of lengths.

    ``asked`` has a column worst, the score that a find has to reach, or null for the
    query's own cells alone.  A range whose vectors are all too short for it is left out.
    """
    rows = asked.withColumn("unit", F.transform("vector", lambda x: x / F.col("norm"))).join(ranges, "size")
    cosine = F.col("worst") / F.col("norm") / F.col("longest")
    reach = F.coalesce(F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * cosine)), F.lit(0.0))
    rows = rows.filter(cosine.isNull() | (cosine <= 1 + 1e-9))
    rows = rows.withColumn("cells", _cells("unit", F.lit(1.0), "lines", reach))
    return stored(rows.select("id", "vector", "size", "halvings", "cells", "worst"), "visits")


def _best(index: DataFrame, visiting: DataFrame, k: int) -> DataFrame:
    """The ``k`` best finds of each query among the vectors of the cells it visits, none below its worst."""

    def side(rows: DataFrame, held: bool) -> DataFrame:
        rows = rows.select("id", "vector", "size", "halvings", "worst", F.explode("cells").alias("cell"))
        return rows.withColumns({"held": F.lit(held), "asks": F.lit(not held)})

    held = index.withColumn("worst", F.lit(None).cast("double"))
    tiles = tiled(side(held, True).unionByName(side(visiting, False)), ROOM, "id", TILE_ROWS)
    # Dealt by tile, as Spark would otherwise leave all tiles of a large cell in the task that split it.
    tile = [*ROOM, "line", "column"]
    tiles = tiles.repartition(*tile).groupBy(tile)
    found = tiles.applyInPandas(_best_of_tile(k), "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest(
    queries: DataFrame, vectors: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` found with the largest inner product with each query.

    Returns query_id, rank (from 1), vec_id and score, ties to the smaller vec_id.
    A query gets fewer rows only if there are fewer other ids.
    A query never finds rows with its own id, and rows that repeat an id count once.
    Rows without an id and vectors that are null, empty, zero or hold null or
    non-finite components take no part.  Vectors of different length never meet.
    """
    index, ranges = build_index(vectors, k, id_col, vector_col)
    asked = _usable(queries, id_col, vector_col)
    unknown = F.lit(None).cast("double")
    first = _best(index, visits(asked.withColumn("worst", unknown), ranges), k)
    # With fewer than k finds nothing is known, and the query looks as far as vectors can lie apart.
    worst = first.groupBy("query_id").agg(F.min("score").alias("kth"), F.count("*").alias("finds"))
    far = asked.join(worst, asked["id"] == worst["query_id"], "left").join(
        ranges.groupBy("size").agg(F.max("longest").alias("top")), "size"
    )
    far = far.withColumn("worst", F.when(F.col("finds") >= k, F.col("kth")).otherwise(-F.col("norm") * F.col("top")))
    found = stored(_best(index, visits(far.select(*asked.columns, "worst"), ranges), k), "neighbours")
    short = asked.join(found.filter(F.col("rank") == k), F.col("id") == F.col("query_id"), "left_anti")
    if not short.isEmpty():
        everywhere = F.array(F.lit(0).cast("long"))
        whole = lambda rows: rows.withColumns({"halvings": F.lit(0), "cells": everywhere, "worst": unknown})
        rest = _best(whole(index), whole(short), k)
        found = found.join(rest.select("query_id").distinct(), "query_id", "left_anti").unionByName(rest)
    return found.select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors.filter("vec_id % 20 = 0"), vectors)
