"""Links between documents whose sets of word n-grams overlap enough, and their groups.

A set of n grams can only link with sets that share T of them, so a document searches
the inverted lists of its grams for those that occur T times. The lists are divided:
the T - 1 longest are never merged. Whoever occurs T times must be in one of the
others, the short lists, which Spark's shuffle merges; the long ones are then probed
by binary search for those candidates alone.

Documents with equal sets are one class. The short lists first link each class with one
member of its nearest list and of each list of two; what remains is compared across the groups found so far, behind a
bound on the difference of two sets that sketches of their parities give. Both bounds
are exact, so no link between groups is lost, and pairs within a group are not listed.
Of many near copies, each list first names a spanning forest of the closest pairs, one
fewer than groups. Only a list whose forest does not link as a whole names all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.llm.components import components
from tripwise.llm.tables import discard, stored
from tripwise.llm.words import mix, shingles, slices, texts_of, with_columns
from tripwise.operators.joins import broadcast_if_small, join_back

# Grams in more than one of this many documents are ordered by their frequency, so that
# few short lists are theirs. Their table has at most this many times the mean set size.
FREQUENT = 2000

# Bits of a sketch at least; a larger set has a bit for each gram, rounded up to a power of
# two, as full sketches of different long texts would look alike.
SKETCH_BITS = 1024

# Keys of documents to compare that are sent to all tasks, so that no other text is shuffled.
# More keys are joined by a shuffle.
KEYS = 1_000_000

# Shingles of the texts compared in one cell, on average or on either side.
CELL = 1_000_000

# Members of a list compared in one task; longer lists are cut into pairs of blocks.
BLOCK = 1000

# Pairs of a list that a task holds before it thins them out to their spanning forest.
HELD_PAIRS = 200_000


def document_sets(batch: pa.RecordBatch, text: str, n: int) -> Iterator[np.ndarray]:
    texts = texts_of(batch, text)
    hashes = texts.hashes()
    for a, b in zip(texts.first[:-1], texts.first[1:], strict=True):
        yield shingles(hashes[a:b], n)


def frequent_grams(docs: DataFrame, text: str, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Grams of more than one in ``FREQUENT`` documents, ascending, with their counts.

    Each task leaves out the grams it has seen once, so counts may fall a little short;
    they only decide the order in which lists are merged.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            grams, counts = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_counts=True)
            often = counts > 1
            return pa.RecordBatch.from_arrays([pa.array(grams[often].view(np.int64)), pa.array(counts[often])], ["gram", "n"])

        for batch in batches:
            for part in slices(batch, text):
                held.extend(document_sets(part, text, n))
            if sum(map(len, held)) > 8_000_000:
                yield counted()
                held.clear()
        yield counted()

    least = docs.count() / FREQUENT
    sums = docs.select(text).mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    table = sums.filter(F.col("n") > least).toArrow()
    grams = table["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], table["n"].to_numpy()[order]


def classes(docs: DataFrame, text: str, n: int, percent: int) -> DataFrame:
    """Add ``n_shingles``, ``set_id`` (a hash of the whole set), ``sketch`` and ``short``.

    ``sketch`` holds the parity of the set's size in each of its buckets, whose number is a
    power of two, so that a sketch folds down to the width of a shorter one; ``short`` are the grams whose lists are merged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent_grams(docs, text, n))

    def start() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        frequent, counts = shared.value

        def run(batch: pa.RecordBatch) -> list[pa.Array]:
            sizes, ids, sketches, short = [], [], [], []
            for grams in document_sets(batch, text, n):
                sizes.append(len(grams))
                ids.append(set_id(grams))
                width = max(SKETCH_BITS, 1 << len(grams).bit_length())
                bits = np.bincount((grams >> np.uint64(20)).astype(np.int64) % width, minlength=width) & 1
                sketches.append(np.packbits(bits.astype(np.uint8)).view(np.int64))
                merged = len(grams) - (percent * len(grams) + 99) // 100 + 1 if len(grams) else 0
                at = np.minimum(np.searchsorted(frequent, grams), max(0, len(frequent) - 1))
                hot = frequent[at] == grams if len(frequent) else np.zeros(len(grams), dtype=bool)
                first = grams[~hot][:merged]
                if len(first) < merged:
                    rest = grams[hot][np.argsort(counts[at[hot]], kind="stable")]
                    first = np.concatenate([first, rest[: merged - len(first)]])
                short.append(first.view(np.int64))
            return [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(sketches, pa.list_(pa.int64())), pa.array(short, pa.list_(pa.int64()))]

        return run

    fields = [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_id", T.LongType()),
        T.StructField("sketch", T.ArrayType(T.LongType())),
        T.StructField("short", T.ArrayType(T.LongType())),
    ]
    return with_columns(docs, fields, start, text).drop(text)


def set_id(grams: np.ndarray) -> int | None:
    """A hash of a whole set; none for the empty set."""
    return int(mix(grams).sum(dtype=np.uint64).view(np.int64)) if len(grams) else None


def verified(pairs: DataFrame, docs: DataFrame, reps: DataFrame, key: str, text: str, n: int, percent: int) -> DataFrame:
    """The pairs of classes ``a``, ``b`` that link, by probing one set for the grams of the other.

    Pairs of one ``family`` are compared together. Small families share a cell; a large
    one is cut into blocks, with a cell for each two of them that hold a pair. So a text
    is sent once for each of its cells, however many pairs it is in. Texts are sent
    instead of their sets, which are several times larger.
    """
    members = pairs.select("family", F.explode(F.array("a", "b")).alias("set_id")).distinct().join(reps, "set_id")
    families = stored(members.groupBy("family").agg(F.sum("n_shingles").alias("size")))
    cells = (families.agg(F.sum("size")).first()[0] or 0) // CELL + 1
    large = families.filter(F.col("size") > CELL).selectExpr("family", f"cast(ceil(size / {CELL}) as int) as blocks")
    sides = [F.expr(f"pmod(hash({x}), blocks)") for x in "ab"]
    cell = F.when(F.col("blocks").isNull(), F.pmod(F.xxhash64("family"), F.lit(cells)))
    cell = cell.otherwise(F.xxhash64("family", F.least(*sides), F.greatest(*sides)))
    dealt = stored(pairs.join(broadcast_if_small(large), "family", "left").select("a", "b", cell.alias("cell")))
    wanted = dealt.select("cell", F.explode(F.array("a", "b")).alias("set_id")).distinct().join(reps, "set_id").selectExpr("rep", "cell as place")
    texts = docs.select(F.col(key).alias("rep"), F.col(text).alias("text")).join(broadcast_if_small(wanted, KEYS), "rep")

    def probe(asked: pa.Table, held: pa.Table) -> pa.Table:
        # Sets are told by their hash, as rows with equal keys may hold several texts.
        sets = {}
        for batch in held.to_batches():
            for part in slices(batch, "text"):
                sets.update((set_id(grams), grams) for grams in document_sets(part, "text", n))
        linked = [link(sets.get(a), sets.get(b), percent) for a, b in zip(asked["a"].to_pylist(), asked["b"].to_pylist(), strict=True)]
        return asked.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    together = dealt.groupBy("cell").cogroup(texts.select("place", "text").groupBy("place"))
    result = stored(together.applyInArrow(probe, "a long, b long"))
    discard(families, dealt)
    return result


def link(x: np.ndarray | None, y: np.ndarray | None, percent: int) -> bool:
    """Whether two ascending sets have ``percent`` of their union in common."""
    if x is None or y is None:
        return False
    few, many = sorted((x, y), key=len)
    both = int((many[np.minimum(np.searchsorted(many, few), len(many) - 1)] == few).sum())
    return 100 * both >= percent * (len(x) + len(y) - both)


def near(pairs: DataFrame, unique: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that sizes and sketches allow to link."""
    sides = [unique.selectExpr(f"set_id as {x}", f"n_shingles as n_{x}", f"sketch as sketch_{x}") for x in "ab"]
    width = "least(size(sketch_a), size(sketch_b))"

    def folded(x: str) -> str:
        part = f"aggregate(sequence(i, size({x}) - 1, {width}), 0L, (bits, j) -> bits ^ {x}[j])"
        return f"if(size({x}) = {width}, {x}, transform(sequence(0, {width} - 1), i -> {part}))"

    apart = f"aggregate(zip_with({folded('sketch_a')}, {folded('sketch_b')}, (x, y) -> bit_count(x ^ y)), 0, (n, x) -> n + x)"
    both = pairs.join(sides[0], "a").join(sides[1], "b")
    fits = f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"
    return both.filter(fits).filter(f"{100 + percent} * {apart} <= {100 - percent} * (n_a + n_b)").select("a", "b")


def forest(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Positions of the edges ``x``-``y`` in the spanning forest that prefers earlier ones.

    In each round every tree takes its first edge to another tree.
    """
    names, ends = np.unique(np.concatenate([x, y]), return_inverse=True)
    x, y = ends.reshape(2, -1)
    tree = np.arange(len(names))
    edges, taken = np.arange(len(x)), [np.zeros(0, np.int64)]
    while len(edges := edges[tree[x[edges]] != tree[y[edges]]]):
        first = np.full(len(names), len(x))
        for side in (x, y):
            np.minimum.at(first, tree[side[edges]], edges)
        own = np.flatnonzero(first < len(x))
        taken.append(first[own])
        onto = np.arange(len(names))
        onto[own] = tree[x[first[own]]] + tree[y[first[own]]] - own
        # Two trees that took the same edge point at each other; the smaller one stays.
        onto = np.where((onto[onto] == np.arange(len(names))) & (onto > np.arange(len(names))), np.arange(len(names)), onto)
        while (onto[onto] != onto).any():
            onto = onto[onto]
        tree = onto[tree]
    return np.unique(np.concatenate(taken))


def possible(group: pa.Table, percent: int, every: bool) -> pa.Table:
    """Pairs of a list's members in different components that sizes and sketches allow to link.

    Unless ``every`` one is asked for, these are the closest pairs that lead from each
    component to all others that any pairs lead to.
    """
    group = group.sort_by("n_shingles").combine_chunks()
    size, root, ids, block = (group[c].to_numpy() for c in ("n_shingles", "root", "set_id", "block"))
    across = group["low"][0] != group["high"][0]
    last = np.searchsorted(size, 100 * size // percent, side="right")
    sketches = group["sketch"].combine_chunks()
    widths = pc.list_value_length(sketches).to_numpy()
    ends = np.cumsum(widths)
    words = sketches.flatten().to_numpy().view(np.uint64)

    def folded(first: int, stop: int, width: int) -> np.ndarray:
        """The sketches of some members, the longer ones folded down to ``width``."""
        cuts = np.flatnonzero(np.diff(widths[first:stop])) + first + 1
        parts = zip([first, *cuts], [*cuts, stop], strict=True)
        return np.concatenate([np.bitwise_xor.reduce(words[ends[i] - widths[i] : ends[j - 1]].reshape(j - i, -1, width), axis=1) for i, j in parts])

    def thinned(found: list[np.ndarray]) -> np.ndarray:
        i, j, apart = pairs = np.concatenate(found, axis=1)
        if every:
            return pairs
        low, high = np.minimum(ids[i], ids[j]), np.maximum(ids[i], ids[j])
        pairs = pairs[:, np.lexsort((high, low, apart / (size[i] + size[j])))]
        return pairs[:, forest(root[pairs[0]], root[pairs[1]])]

    found, held = [np.zeros((3, 0), np.int64)], 0
    # Sketches are as wide as sets are large, so members of one width follow each other.
    for width in np.unique(widths):
        low, high = np.searchsorted(widths, [width, width + 1])
        bits = folded(low, last[high - 1], width)
        for i in np.flatnonzero(last[low:high] > np.arange(low, high) + 1) + low:
            others = slice(i + 1, last[i])
            close = root[others] != root[i]
            if across:
                close &= block[others] != block[i]
            if close.any():
                apart = np.bitwise_count(bits[i + 1 - low : last[i] - low] ^ bits[i - low]).sum(axis=1, dtype=np.int64)
                close &= (100 + percent) * apart <= (100 - percent) * (size[others] + size[i])
                found.append(np.stack([np.full(int(close.sum()), i), np.flatnonzero(close) + i + 1, apart[close]]))
                held += found[-1].shape[1]
                if held > HELD_PAIRS and not every:
                    found, held = [thinned(found)], 0
    i, j, _ = thinned(found)
    gram = np.full(len(i), group["gram"][0].as_py())
    return pa.table({"gram": gram, "a": np.minimum(ids[i], ids[j]), "b": np.maximum(ids[i], ids[j])})


def across_lists(rest: DataFrame, unique: DataFrame, percent: int, every: bool) -> DataFrame:
    """The ``possible`` pairs of all lists whose members have several roots, each with the gram of its list."""
    # Lists of the same members, told by their number and a hash, are compared once.
    mixed = (
        rest.groupBy("gram")
        .agg(F.min("root").alias("x"), F.max("root").alias("y"), F.count("*").alias("weight"), F.expr("bit_xor(xxhash64(set_id))").alias("same"))
        .filter("x < y")
        .groupBy("same", "weight")
        .agg(F.min("gram").alias("gram"))
        .select("gram", "weight")
    )
    blocks = F.expr(f"cast(ceil(members / {BLOCK}) as int)")
    dealt = (
        join_back(rest, mixed, ["gram"], "weight")
        .join(unique.select("set_id", "n_shingles", "sketch"), "set_id")
        .withColumn("block", F.pmod(F.hash("set_id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("gram", "set_id", "root", "n_shingles", "sketch", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    return stored(dealt.groupBy("gram", "low", "high").applyInArrow(lambda g: possible(g, percent, every), "gram long, a long, b long"))


def with_roots(rows: DataFrame, roots: DataFrame, *nodes: str) -> DataFrame:
    """Add ``root_<node>`` for each of the columns ``nodes``; a node without links is its own root."""
    for node in nodes:
        named = roots.selectExpr(f"node as {node}", f"root as root_{node}")
        rows = rows.drop(f"root_{node}").join(named, node, "left").withColumn(f"root_{node}", F.coalesce(f"root_{node}", node))
    return rows


def across_groups(pairs: DataFrame, links: DataFrame, verify: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """``links`` and those among ``pairs`` that join further groups, and the ``components`` of all these.

    One pair is verified first for each two groups, then eight, and so on. Pairs whose
    groups have been joined meanwhile need no look, so few texts are compared.
    """
    families = components(pairs).selectExpr("node as a", "root as family")
    pairs = pairs.join(families, "a")
    most = 1
    while True:
        roots = components(links)
        pairs = with_roots(pairs, roots, "a", "b")
        groups = [F.least("root_a", "root_b"), F.greatest("root_a", "root_b")]
        place = F.row_number().over(Window.partitionBy(*groups).orderBy("a", "b"))
        pairs = stored(pairs.filter("root_a <> root_b").withColumn("place", place))
        if pairs.isEmpty():
            return links, roots
        links = stored(links.unionByName(verify(pairs.filter(F.col("place") <= most))))
        pairs = pairs.filter(F.col("place") > most).drop("place")
        most *= 8


def groups(docs: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Two documents link when the sets of their distinct ``n``-word shingles have
    ``percent`` of their union in common; a text of fewer words counts as one shingle.
    ``component_id`` is the smallest key that links lead to. Texts that are null or have
    no words link with nothing. Rows with equal keys are documents of their own.
    """
    docs = docs.select(key, text)
    rows = stored(classes(docs, text, n, percent))
    reps = stored(rows.filter("set_id is not null").groupBy("set_id").agg(F.min(key).alias("rep"), F.first("n_shingles").alias("n_shingles")))
    unique = rows.filter("set_id is not null").dropDuplicates(["set_id"]).select("set_id", "n_shingles", "sketch", "short")
    unique = stored(unique)
    short = unique.select("set_id", F.explode("short").alias("gram"))
    lists = short.groupBy("gram").agg(F.count("*").alias("members"), F.min("set_id").alias("hub")).filter("members > 1")
    merged = stored(join_back(short, lists, ["gram"], "members"))
    # Each class meets the first member of the list that it shares most grams with, and
    # whoever is alone with it in a list. Lists of two are then done with.
    met = merged.filter("set_id <> hub").groupBy("set_id", "hub").agg(F.count("*").alias("count"), F.min("members").alias("members"))
    stars = met.groupBy("set_id").agg(F.expr("max_by(hub, struct(count, hub))").alias("hub")).selectExpr("hub as a", "set_id as b")
    stars = stars.unionByName(met.filter("members = 2").selectExpr("hub as a", "set_id as b")).distinct()
    stars = near(stars, unique, percent).withColumn("family", F.col("a"))
    links = verified(stars, docs, reps, key, text, n, percent)

    def verify(some: DataFrame) -> DataFrame:
        return verified(some, docs, reps, key, text, n, percent)

    rest = merged.filter("members > 2").drop("hub")
    rest = stored(with_roots(rest, components(links), "set_id").withColumnRenamed("root_set_id", "root"))
    discard(merged)
    pairs = across_lists(rest, unique, percent, every=False)
    links = stored(links.unionByName(verify(pairs.select("a", "b").distinct().withColumn("family", F.col("a")))))
    roots = components(links)
    # A list is done with once each pair of its forest is in one group.
    left = stored(with_roots(pairs, roots, "a", "b").filter("root_a <> root_b").select("gram").distinct())
    if not left.isEmpty():
        again = stored(with_roots(rest.drop("root").join(left, "gram"), roots, "set_id").withColumnRenamed("root_set_id", "root"))
        pairs = across_lists(again, unique, percent, every=True)
        links, roots = across_groups(pairs.select("a", "b").distinct(), links, verify)
        discard(again)
    discard(rest, unique)

    roots = roots.withColumnRenamed("node", "set_id")
    named = reps.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    least = named.groupBy("root").agg(F.min("rep").alias("component_id"))
    named = named.join(least, "root").select("set_id", "component_id")
    return rows.join(named, "set_id", "left").select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those that have a smaller key in their group."""
    rest = groups(docs, key=key, text=text).filter(f"component_id < {key}").select(key).distinct()
    return docs.join(stored(rest), key, "left_anti")
