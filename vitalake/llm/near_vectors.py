"""Near-duplicate embeddings by dual traversal of cover trees, exact at the threshold.

Vectors with the same label are dealt into blocks, and every two blocks meet in
one task. There each block is covered by nested balls whose radii halve from
level to level. Two balls are compared further only if their centres are close
enough, given both covering radii, for a pair within the threshold distance;
what reaches the leaves is compared in full.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.blocks import meeting_blocks, per_cell
from vitalake.llm.components import connected_components
from vitalake.llm.staging import staged

BLOCK = 2048
LEAF = 128
MOST_CHILDREN = 32


@dataclass
class Ball:
    """A centre, the rows it covers, the exact radius that covers them and the balls one level down."""

    centre: np.ndarray
    rows: np.ndarray
    radius: float
    children: list[Ball] = field(default_factory=list)


def _distance(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (points @ centre)))


def cover_tree(points: np.ndarray, rows: np.ndarray, level_radius: float = 2.0) -> Ball:
    """Covers unit vectors with balls of halving radius until few rows are left or they no longer cluster."""
    centre = points[rows[0]]
    ball = Ball(centre, rows, float(_distance(points[rows], centre).max()))
    while level_radius / 2 >= ball.radius > 0:
        level_radius /= 2
    if len(rows) > LEAF and ball.radius > 0:
        left, groups = rows, []
        while len(left) and len(groups) <= MOST_CHILDREN:
            near = _distance(points[left], points[left[0]]) <= level_radius / 2
            near[0] = True
            groups.append(left[near])
            left = left[~near]
        if not len(left):
            ball.children = [cover_tree(points, g, level_radius / 2) for g in groups]
    return ball


def close_pairs(points: np.ndarray, left: Ball, right: Ball, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows under the two balls with at least the given cosine."""
    reach = (2 - 2 * cosine) ** 0.5 + 1e-9
    open_pairs, found = [(left, right)], [(np.empty(0, np.int64),) * 2]
    while open_pairs:
        a, b = open_pairs.pop()
        if np.linalg.norm(a.centre - b.centre) > reach + a.radius + b.radius:
            continue
        if a.children and (a.radius >= b.radius or not b.children):
            open_pairs += [(c, b) for c in a.children]
        elif b.children:
            open_pairs += [(a, c) for c in b.children]
        else:
            i, j = np.nonzero(points[a.rows] @ points[b.rows].T >= cosine)
            found.append((a.rows[i], b.rows[j]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _smallest_connected(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row the smallest id it is connected with by the links a-b."""
    label, before = ids.copy(), None
    while before is None or (label != before).any():
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, before[a])
    return label


def near_vector_groups(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """One row per vector with its links and group: ``vec_id, n_links, component_id, kept``.

    Vectors are linked when their labels are equal and their cosine, in double
    precision, reaches ``cosine``. ``component_id`` is the smallest id reachable
    by links; that vector is kept. Vectors without a label, and those that are
    null, empty, zero or hold a null or non-finite component, are linked with
    nothing. So are rows without an id. Rows that repeat an id each get a row and
    count as separate vectors. Vectors of different lengths are never linked.
    An empty table gives an empty result.
    """
    as_double = F.col("embedding").cast("array<double>")
    sound = F.forall(as_double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound & F.exists(as_double, lambda x: x != 0)
    rows = vectors.select("vec_id", "label", as_double.alias("embedding"), F.coalesce(usable, F.lit(False)).alias("ok"))
    same = staged(
        rows.where("ok").groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
        "vectors",
    ).withColumn("class", F.xxhash64("label", "embedding"))

    def links(cell: pd.DataFrame):
        values = np.stack(cell["embedding"].to_numpy())
        values = values / np.abs(values).max(axis=1, keepdims=True)
        points = values / np.sqrt((values * values).sum(axis=1, keepdims=True))
        own, alone = cell["own"].to_numpy(), bool(cell["alone"].iloc[0])
        left = np.flatnonzero(own == own.min())
        right = left if alone else np.flatnonzero(own != own.min())
        if not len(right):
            return (np.empty(0, np.int64),) * 4
        tree = cover_tree(points, left)
        a, b = close_pairs(points, tree, tree if alone else cover_tree(points, right), cosine)
        a, b = (a[a != b], b[a != b]) if alone else (np.r_[a, b], np.r_[b, a])
        ids, copies, classes = (cell[c].to_numpy() for c in ("id", "copies", "class"))
        linked, at = np.unique(a, return_inverse=True)
        others = np.bincount(at, copies[b], len(linked)).astype(np.int64)
        return classes[linked], ids[linked], others, _smallest_connected(ids, a, b)[linked]

    group = F.xxhash64("label", F.size("embedding"))
    cells = meeting_blocks(same.withColumn("group", group), "group", "class", BLOCK)
    found = staged(per_cell(cells, links, ("class", "id", "others", "least")), "vector_links")
    others = found.groupBy("class", "id").agg(F.sum("others").alias("others"))
    groups = connected_components(found.select("id", "least")).withColumnRenamed("id", "member")
    known = (
        same.join(others, ["class", "id"], "left")
        .join(groups, F.col("id") == F.col("member"), "left")
        .select(
            "label",
            "embedding",
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"),
            F.coalesce("component_id", "id").alias("component"),
            F.lit(True).alias("ok"),
        )
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(known, ["label", "embedding", "ok"], "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
