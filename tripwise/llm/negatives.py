"""Hard negatives for contrastive training: near misses of another label.

For each anchor, the best rows of its own label are its positives. A hard negative has
another label and scores close to a positive, within a window below it. Scores are inner
products.

Vectors are sorted by the nearest of some pivots and cut into blocks. A task builds a cover
tree of each of its blocks and searches it for every anchor of a pass. It carries the best
rows from block to block, so later blocks are skipped sooner, and returns only those,
however large a label or a group of equal vectors is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm import cover_tree
from tripwise.llm.tables import discard, stored
from tripwise.llm.vectors import finite, matrix, scaled
from tripwise.sources.scratch import shared_folder

# Vectors around which rows are sorted. Any number gives the same result.
PIVOTS = 64

# Vectors of one cover tree; building it takes time in the square of this.
BLOCK = 2048

# Anchors sent to all tasks at once, which bounds what the driver holds.
ANCHORS = 20_000

# Products below this size are exact in floating point.
LARGEST = 1 << 53


def sorted_rows(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` sorted by their nearest pivot, evenly divided however many share one."""
    pivots = matrix(rows.orderBy(F.xxhash64("id"), "x").limit(PIVOTS).toArrow()["x"].combine_chunks(), width).astype(float)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"], width).astype(float)
            cell = ((pivots**2).sum(axis=1) - 2 * x @ pivots.T).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32))], [*batch.schema.names, "cell"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    placed = rows.mapInArrow(run, f"{schema}, cell int")
    return placed.repartitionByRange("cell", F.xxhash64("id")).sortWithinPartitions("cell").drop("cell")


def search(rows: DataFrame, anchors: pa.Table, width: int, of: np.ndarray, windows: np.ndarray, same_label: bool, k: int) -> DataFrame:
    """``query``, ``id``, ``score`` and ``rank`` of the first ``k`` rows for each query.

    Query i searches for anchor ``of[i]`` between the least and the largest score that
    ``windows[i]`` holds.
    """
    context = rows.sparkSession.sparkContext
    x = matrix(anchors["x"].combine_chunks(), width).astype(float)
    sent = context.broadcast((x, anchors["id"].to_pylist(), anchors["label"].to_pylist(), of.tolist(), windows.tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x, anchor_ids, anchor_labels, of, windows = sent.value
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in (b.slice(at, BLOCK) for b in batches for at in range(0, b.num_rows, BLOCK)):
            order, tree = cover_tree.build(matrix(batch["x"], width))
            if tree.norm**2 >= LARGEST:
                raise ValueError("vectors are too long for exact scores; use a smaller scale")
            ids = batch["id"].to_numpy(zero_copy_only=False)[order]
            labels = batch["label"].to_numpy(zero_copy_only=False)[order]
            last, allowed = -1, None
            for query, (anchor, (low, high)) in enumerate(zip(of, windows, strict=True)):
                if anchor != last:
                    last = anchor
                    allowed = ((labels == anchor_labels[anchor]) == same_label) & (ids != anchor_ids[anchor])
                old_ids, old = best.get(query, (ids[:0], np.zeros(0)))
                new_ids, new = cover_tree.search(tree, x[anchor], allowed, ids, max(low, old[-1]) if len(old) == k else low, high, k)
                if len(new):
                    all_ids, scores = np.concatenate([old_ids, new_ids]), np.concatenate([old, new])
                    first = np.lexsort((all_ids, -scores))[:k]
                    best[query] = all_ids[first], scores[first]
        if best:
            queries = np.repeat(np.fromiter(best, dtype=np.int32), [len(i) for i, _ in best.values()])
            ids, scores = (np.concatenate(part) for part in zip(*best.values(), strict=True))
            columns = [pa.array(queries), pa.array(ids, anchors.schema.field("id").type), pa.array(scores.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["query", "id", "score"])

    found = rows.mapInArrow(run, f"query int, id {rows.schema['id'].dataType.simpleString()}, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    result = stored(found.withColumn("rank", place).filter(F.col("rank") <= k))
    sent.destroy()
    return result


def mine(
    vectors: DataFrame,
    anchors: str,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: int = 256,
) -> DataFrame:
    """The first ``negatives`` hard negatives for each positive of each anchor.

    ``vectors`` has ``id``, ``label`` and ``vector``; ``anchors`` is a condition on these rows.
    An anchor's positives are its best ``positives`` other rows of the same label. A hard
    negative has another label and scores from ``least_percent`` to ``most_percent`` of the
    positive's score, so a positive with a negative score has none. Larger scores come first,
    then smaller ids. A component counts as floor(``scale`` * component), so scores are exact.

    Rows without id, label or vector, or with a component that is null or not finite, take no
    part. Shorter vectors count as if zeros followed. An id that several rows share is never
    paired with itself; as an anchor it stands for its smallest row, elsewhere each row counts.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``; anchors and positives without hard negatives have no row.
    """
    spark = vectors.sparkSession
    rows = vectors.filter(finite("vector") & F.col("id").isNotNull() & F.col("label").isNotNull())
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    padded = F.concat(scaled("vector", scale), F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    chosen = rows.filter(anchors).select("id", "label", padded.alias("x"))
    chosen = stored(chosen.groupBy("id").agg(F.min(F.struct("label", "x")).alias("r")).select("id", "r.label", "r.x"))
    passes = -(-chosen.count() // ANCHORS)
    rows = stored(sorted_rows(rows.select("id", "label", padded.alias("x")), width)) if passes else rows
    path = shared_folder(spark, "hard-negatives")
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"anchor_id {id_type}, positive_id {id_type}, rank int, negative_id {id_type}, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(path)
    for i in range(passes):
        part = chosen.filter(F.pmod(F.xxhash64("id"), F.lit(passes)) == i).toArrow()
        each = np.arange(len(part))
        near = search(rows, part, width, each, np.tile([-np.inf, np.inf], (len(part), 1)), True, positives)
        pairs = near.orderBy("query", "rank").toArrow()
        anchor, score = pairs["query"].to_numpy(), pairs["score"].to_numpy()
        windows = np.column_stack([-(-least_percent * score // 100), most_percent * score // 100]).astype(float)
        far = search(rows, part, width, anchor, windows, False, negatives)
        about = pa.table({
            "query": pa.array(np.arange(len(pairs), dtype=np.int32)),
            "anchor_id": part["id"].combine_chunks().take(pa.array(anchor)),
            "positive_id": pairs["id"],
            "positive_score": pairs["score"],
        })
        # At most ``ANCHORS`` times ``positives`` rows.
        named = far.join(F.broadcast(spark.createDataFrame(about)), "query")
        named.selectExpr("anchor_id", "positive_id", "rank", "id as negative_id", "positive_score", "score as negative_score").write.mode("append").parquet(path)
        discard(near, far)
    discard(chosen, *([rows] if passes else []))
    return spark.read.schema(schema).parquet(path)
