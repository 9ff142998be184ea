"""Outlier rules over text statistics, robust to the outliers themselves.

Each text becomes a vector of transformed statistics. For every group (a language and
source), the minimum covariance determinant estimate finds the half or more of its
texts that vary least together and takes their mean and covariance; texts far from it
by Mahalanobis distance are rejected. The estimate is refined by concentration steps:
each is one aggregation of sums per group, so a group that holds most rows costs no
more than any other, and estimates are broadcast to the texts while they are few. Everything is a built-in column expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.tables import stored
from tripwise.operators.joins import DIMENSION_BROADCAST_ROWS

# A word is a run of characters other than blanks, tabs and line ends.
BLANK = r"[\x20\x09-\x0D]+"
WINDOW = 8

# Share of each group that the estimate keeps, and the concentration steps.
CORE_SHARE = 0.75
STEPS = 4

# The covariance of the core 75 % of a normal cloud, against that of the whole, in five dimensions.
CORE_SCALE = 1.6

# Squared distance beyond which a text is an outlier: one in a million of a normal cloud of five dimensions.
CUTOFF = 36.0

# Groups with fewer texts than this are judged by the estimate of all texts of their language.
LEAST_GROUP = 200

# Transformed statistics, each with the standard deviation that it has at least, so that
# groups which hardly vary don't reject a text for a trifle.
FEATURES = {
    "f_length": ("ln(1 + n_words)", 1.0),
    "f_word": ("ln((1 + word_chars) / (1 + n_words))", 0.12),
    "f_symbol": ("ln(0.01 + n_symbols / (1 + word_chars))", 0.45),
    "f_line": ("sqrt(n_dup_lines / (1 + n_lines))", 0.12),
    "f_repeat": ("sqrt(n_repeat_words / (1 + n_words))", 0.12),
}


def statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use; a null text counts as empty.

    ``n_repeat_words`` are the words inside runs of eight words that occur twice or more.
    Texts without such runs, most of them, are told by their number of distinct runs.
    """
    t = f"coalesce(`{text}`, '')"
    words = docs.withColumns(
        {
            "_words": F.expr(f"filter(split({t}, r'{BLANK}'), x -> x != '')"),
            "_lines": F.expr(f"filter(split({t}, '\\n'), x -> rlike(x, r'[^\\x20\\x09-\\x0D]'))"),
            "n_symbols": F.expr(f"cast(length({t}) - length(translate({t}, '#*$%&|<>', '')) as bigint)"),
        }
    )
    runs = f"transform(sequence(1, size(_words) - {WINDOW - 1}), i -> xxhash64(slice(_words, i, {WINDOW})))"
    counted = words.withColumns(
        {
            "n_words": F.expr("cast(size(_words) as bigint)"),
            "word_chars": F.expr("cast(length(array_join(_words, '')) as bigint)"),
            "n_lines": F.expr("cast(size(_lines) as bigint)"),
            "n_dup_lines": F.expr("cast(size(_lines) - size(array_distinct(_lines)) as bigint)"),
            "_runs": F.expr(f"if(size(_words) > {WINDOW}, {runs}, cast(array() as array<bigint>))"),
        }
    ).drop("_words", "_lines")
    # Positions of the runs that have an equal one, ascending; each adds the words not covered by the run before.
    covered = f"""
        aggregate(
            array_sort(flatten(transform(
                filter(sequence(1, size(_sorted)), i ->
                    get(_sorted, i - 2).h <=> _sorted[i - 1].h or get(_sorted, i).h <=> _sorted[i - 1].h),
                i -> array(_sorted[i - 1].i)))),
            named_struct('n', 0L, 'to', 0),
            (done, i) -> named_struct('n', done.n + i + {WINDOW} - greatest(done.to, i), 'to', i + {WINDOW}),
            done -> done.n
        )"""
    repeated = counted.withColumn(
        "_sorted",
        F.expr("if(size(array_distinct(_runs)) = size(_runs), null, array_sort(transform(_runs, (h, i) -> struct(h, i))))"),
    )
    return repeated.withColumn("n_repeat_words", F.expr(f"if(_sorted is null, 0L, {covered})")).drop("_runs", "_sorted")


def squared_distance(features: Sequence[str]) -> tuple[list[dict[str, str]], str]:
    """SQL for the squared Mahalanobis distance from means ``m_i`` and covariances ``c_i_j``.

    Returns the columns of the Cholesky factor, in the order in which they build on one
    another, and the distance, which solves the triangular system by substitution.
    """
    factor = []
    for i in range(len(features)):
        for j in range(i + 1):
            rest = " ".join(f"- l_{i}_{k} * l_{j}_{k}" for k in range(j))
            value = f"c_{j}_{i} {rest}"
            factor.append({f"l_{i}_{j}": f"sqrt(greatest(1e-9, {value}))" if i == j else f"({value}) / l_{j}_{j}"})
    return factor, " + ".join(f"z_{i} * z_{i}" for i in range(len(features)))


def joined_by_group(rows: DataFrame, groups: DataFrame, few: bool, how: str = "inner") -> DataFrame:
    """Join with a stored table of groups, which is sent to all tasks if they are ``few``."""
    return rows.join(F.broadcast(groups) if few else groups, "grp", how)


def distances(rows: DataFrame, estimates: DataFrame, features: Sequence[str], few: bool) -> DataFrame:
    """Join each row with the estimate of its group and add ``d2``."""
    factor, total = squared_distance(features)
    for column in factor:
        estimates = estimates.withColumns({k: F.expr(v) for k, v in column.items()})
    n = range(len(features))
    estimates = estimates.select("grp", *[f"m_{i}" for i in n], *[f"l_{i}_{j}" for i in n for j in range(i + 1)])
    joined = joined_by_group(rows, estimates, few)
    for i, name in enumerate(features):
        rest = " ".join(f"- l_{i}_{k} * z_{k}" for k in range(i))
        joined = joined.withColumn(f"z_{i}", F.expr(f"({name} - m_{i} {rest}) / l_{i}_{i}"))
    return joined.withColumn("d2", F.expr(total)).select(*rows.columns, "d2")


def moments(rows: DataFrame, features: Sequence[str], floors: Sequence[float], scale: float = 1.0) -> DataFrame:
    """Mean and covariance of each group's rows; variances are raised by their floors."""
    n = range(len(features))
    means = [F.avg(f).alias(f"m_{i}") for i, f in enumerate(features)]
    pairs = [(i, j) for j in n for i in range(j + 1)]
    covariances = [
        (F.covar_pop(features[i], features[j]) * scale + (floors[i] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}") for i, j in pairs
    ]
    return rows.groupBy("grp").agg(*means, *covariances)


def minimum_covariance(rows: DataFrame, features: Sequence[str], floors: Sequence[float], few: bool) -> DataFrame:
    """Mean and covariance of the tightest ``CORE_SHARE`` of each ``grp``, by concentration steps.

    They start from the medians and the spread around them, which outliers can't move
    far. Each step keeps the rows nearest to the last estimate, which never raises the
    determinant. ``rows`` are read once a step.
    """
    n = range(len(features))
    middle = rows.groupBy("grp").agg(*[F.percentile_approx(f, 0.5, 1000).alias(f"m_{i}") for i, f in enumerate(features)])
    away = [F.percentile_approx(F.abs(F.col(f) - F.col(f"m_{i}")), 0.5, 1000).alias(f"s_{i}") for i, f in enumerate(features)]
    spread = joined_by_group(rows, stored(middle), few).groupBy("grp").agg(*[F.first(f"m_{i}").alias(f"m_{i}") for i in n], *away)
    # 1.4826 turns the median deviation of a normal variable into its standard deviation.
    start = {f"c_{i}_{j}": F.expr(f"pow(1.4826 * s_{i}, 2) + {floors[i] ** 2}") if i == j else F.lit(0.0) for j in n for i in range(j + 1)}
    estimates = stored(spread.withColumns(start).drop(*[f"s_{i}" for i in n]))
    for _ in range(STEPS):
        near = distances(rows, estimates, features, few)
        limits = near.groupBy("grp").agg(F.percentile_approx("d2", CORE_SHARE, 1000).alias("most"))
        core = joined_by_group(near, stored(limits), few).filter("d2 <= most")
        estimates = stored(moments(core, features, floors, CORE_SCALE))
    return estimates


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", groups: Sequence[str] = ("lang", "source")) -> DataFrame:
    """Keys with their statistics, ``base_failed``, ``distance`` and ``kept``, one row per document.

    ``base_failed`` holds for texts of fewer than 20 words or with over 30 % repeated
    ones. The others are kept unless their distance passes ``CUTOFF``; only they shape
    the estimates. A group of fewer than ``LEAST_GROUP`` of them is judged by the estimate of
    its whole language, the first of ``groups``. Null groups form a group of their own. Rows that agree in key and
    text agree in the result.
    """
    named = [F.coalesce(F.col(g).cast("string"), F.lit("")) for g in groups]
    stats = statistics(docs.select(F.col(key), F.col(text), named[0].alias("_wide"), F.to_json(F.array(*named)).alias("_narrow")), text)
    stats = stats.drop(text).withColumns({f: F.expr(e) for f, (e, _) in FEATURES.items()})
    stats = stored(stats.withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")))
    sizes = stats.filter("not base_failed").groupBy("_wide", "_narrow").agg(F.count("*").alias("_texts"))
    few = sizes.limit(DIMENSION_BROADCAST_ROWS + 1).count() <= DIMENSION_BROADCAST_ROWS
    own = F.col("_texts") >= LEAST_GROUP
    # The language's estimate rests on all of its texts, and is made where a small group needs it.
    small = sizes.filter(~own).select("_wide").distinct().withColumn("_any_small", F.lit(True))
    sizes = stored(sizes.join(small, "_wide", "left").select(F.col("_narrow").alias("grp"), own.alias("_own"), "_any_small"))
    rows = joined_by_group(stats.withColumnRenamed("_narrow", "grp"), sizes, few, "left")
    features, floors = list(FEATURES), [floor for _, floor in FEATURES.values()]
    sound = rows.filter("not base_failed")
    counted_in = F.expr("filter(array(if(_own, grp, null), if(_any_small, _wide, null)), x -> x is not null)")
    estimates = minimum_covariance(sound.select(F.explode(counted_in).alias("grp"), *features), features, floors, few)
    placed = sound.withColumn("grp", F.expr("if(_own, grp, _wide)"))
    judged = distances(placed, estimates, features, few).withColumn("kept", F.col("d2") <= CUTOFF)
    failed = rows.filter("base_failed").withColumns({"d2": F.lit(None).cast("double"), "kept": F.lit(False)})
    return judged.unionByName(failed).withColumn("distance", F.sqrt("d2")).drop("grp", "_wide", "_own", "_any_small", "d2", *features)
