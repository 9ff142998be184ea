"""Clusters of embedding vectors around centroids, by exact Lloyd rounds on whole numbers.

A vector keeps its distance to every centroid from when it was last measured, and the
round of that measurement. Centroids have moved since, so the distance is now off by at
most the norm of a centroid's total displacement from then to now. That is never more,
and often much less, than the sum of its moves from round to round. Only centroids that
these bounds can't rule out are measured again, so the result is that of measuring all.

The history of centroids (``rounds`` times ``k`` vectors) is all that the driver holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.tables import discard, stored
from tripwise.llm.vectors import finite, list_rows, matrix, scaled

# Distances of components up to this size are exact in 64 bits for up to 256 components.
LARGEST = 1 << 26

# Rows whose distances are computed at once.
BLOCK = 4096

# Relative margin for the rounding of square roots.
MARGIN = 1e-12


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of the rows of ``a`` to ``b``, or to the rows of ``b``."""
    off = a - b
    return np.einsum("ij,ij->i", off, off)


def nearest(x: np.ndarray, history: np.ndarray, last: np.ndarray, since: np.ndarray, cluster: np.ndarray) -> np.ndarray:
    """Assign the rows of ``x`` to the newest centroids of ``history``.

    ``last`` holds squared distances as last measured, ``since`` the round of each and
    ``cluster`` the assignment so far; all are updated in place. Returns how many
    distances were measured for each row.
    """
    now, k = len(history) - 1, history.shape[1]
    rows = np.arange(len(x))
    moved = np.sqrt(((history - history[now]).astype(float) ** 2).sum(axis=2))
    own = history[now][cluster]
    last[rows, cluster], since[rows, cluster] = squared(x, own), now
    reach = np.sqrt(last[rows, cluster].astype(float)) * (1 + MARGIN)
    least = np.sqrt(last.astype(float)) * (1 - MARGIN) - moved[since, np.arange(k)] * (1 + MARGIN)
    open_ = least <= reach[:, None]
    open_[rows, cluster] = False
    for j in range(k):
        at = np.flatnonzero(open_[:, j])
        last[at, j], since[at, j] = squared(x[at], history[now, j]), now
    current = np.where(since == now, last, np.iinfo(np.int64).max)
    cluster[:] = current.argmin(axis=1)
    return 1 + open_.sum(axis=1)


STATE = "cluster int, distance long, last array<long>, since array<long>, measured long"


class Clusters(NamedTuple):
    """Each vector's cluster, and the centroids by cluster number."""

    assigned: DataFrame
    centroids: list[list[int]]


def assign(vectors: DataFrame, history: np.ndarray) -> DataFrame:
    """``vectors`` (``id``, ``x`` and, but for the first round, their state) at the newest centroids."""
    _, k, width = history.shape
    first = "cluster" not in vectors.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, BLOCK) for b in batches for at in range(0, b.num_rows, BLOCK)):
            x = matrix(batch["x"], width)
            if len(x) and max(x.max(), -x.min()) > LARGEST:
                raise ValueError(f"a scaled component is over {LARGEST}; use a smaller scale")
            if first:
                cluster, measured = np.zeros(len(x), dtype=np.int32), 0
                last, since = np.zeros((len(x), k), dtype=np.int64), np.zeros((len(x), k), dtype=np.int64)
            else:
                cluster, measured = batch["cluster"].to_numpy().copy(), batch["measured"].to_numpy()
                last, since = matrix(batch["last"], k).copy(), matrix(batch["since"], k).copy()
            measured = measured + nearest(x, history, last, since, cluster)
            distance = last[np.arange(len(x)), cluster]
            numbers = [pa.array(cluster), pa.array(distance), list_rows(last), list_rows(since), pa.array(measured)]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["x"], *numbers], names)

    schema = f"id {vectors.schema['id'].dataType.simpleString()}, x array<long>, {STATE}"
    names = ["id", "x", "cluster", "distance", "last", "since", "measured"]
    return vectors.select(*(names[:2] if first else names)).mapInArrow(run, schema)


def means(assigned: DataFrame, before: np.ndarray) -> np.ndarray:
    """The componentwise floor of each cluster's mean; an empty cluster's centroid stays."""
    sums = assigned.select("cluster", F.posexplode("x")).groupBy("cluster", "pos").agg(F.sum("col").alias("s"), F.count("*").alias("n"))
    after = before.copy()
    for row in sums.collect():
        after[row.cluster, row.pos] = row.s // row.n
    return after


def find(vectors: DataFrame, k: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, seed: int = 1) -> Clusters:
    """Cluster vectors around ``k`` centroids in ``rounds`` rounds of assigning and averaging.

    ``vectors`` has ``id`` and ``vector``. A component counts as floor(``scale`` * component),
    and all sums are exact, so the result depends neither on the order of rows nor on how they
    are divided. Rows without an id, and vectors of another width or with a component that is
    null or not finite, are left out. Repeated rows count each time. The vectors whose hash of
    ``seed`` and id is smallest are the first centroids, fewer than ``k`` if there are fewer
    vectors. Among equally near centroids the first one wins.

    ``assigned`` has ``id``, ``cluster``, the squared ``distance`` to its centroid and
    ``measured``, how many distances were computed for the vector.
    """
    kept = vectors.filter((F.size("vector") == width) & finite("vector") & F.col("id").isNotNull())
    state = kept.select("id", scaled("vector", scale).alias("x"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    start = [row.x for row in state.orderBy(order, "x").limit(k).collect()]
    history = np.array(start, dtype=np.int64).reshape(1, len(start), width)
    if not start:
        return Clusters(state.selectExpr("id", "0 as cluster", "0L as distance", "0L as measured"), [])
    before = None
    for i in range(rounds + 1):
        state = stored(assign(state, history))
        if before is not None:
            discard(before)
        before = state
        if i < rounds:
            history = np.concatenate([history, means(state, history[-1])[None]])
    return Clusters(state.select("id", "cluster", "distance", "measured"), history[-1].tolist())
