"""Joins that stay safe when a dimension grows or a key is hot.

Two rules drive these helpers:

- Broadcast only what has a proven size. ``broadcast_if_small`` counts a
  dimension (bounded by ``limit``, so the check itself is cheap) and falls back
  to Spark's own join choice beyond the bound.
- One key may hold a third of all rows (a busy city, a heavy rider). Joining
  per-key statistics back to the rows they came from would then send that third
  through one shuffle partition. ``join_back`` finds the hot keys from the
  statistics themselves, broadcasts only them (at most ``1 / hot_share`` keys,
  because their weights add up to at most the total), and shuffles the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.sources.scratch import cut_lineage

# Dimensions up to this many rows are broadcast to every task.
DIMENSION_BROADCAST_ROWS = 200_000

# A key is hot when it carries more than this share of all rows.
HOT_SHARE = 0.001


def broadcast_if_small(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def join_back(
    rows: DataFrame,
    stats: DataFrame,
    keys: Sequence[str],
    weight: str,
    hot_share: float = HOT_SHARE,
) -> DataFrame:
    """Inner-join per-key ``stats`` (one row per key) back onto ``rows``.

    ``weight`` is the column of ``stats`` holding the number of ``rows`` behind
    each key. Keys above ``hot_share`` of the total weight are joined by
    broadcasting their (bounded) statistics, so their rows never shuffle; the
    remaining keys use an ordinary shuffled join. Rows with a null key match
    nothing, as in any inner join.

    ``stats`` is read four times (its total, the hot keys, their statistics and
    the rest), so it is materialized first with ``cut_lineage``: it is computed
    once, and the later reads, and any retry after a lost executor, start from
    the checkpoint files in the shared checkpoint folder.
    """
    keys = list(keys)
    stats = cut_lineage(stats)
    total = stats.agg(F.sum(weight)).first()[0] or 0
    hot = stats.filter(F.col(weight) > F.lit(float(total) * hot_share))
    hot_keys = F.broadcast(hot.select(*keys))
    hot_part = rows.join(F.broadcast(hot), keys, "inner")
    cold_stats = stats.join(hot_keys, keys, "left_anti")
    cold_part = rows.join(hot_keys, keys, "left_anti").join(cold_stats, keys, "inner")
    return hot_part.unionByName(cold_part)
