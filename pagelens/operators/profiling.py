"""Corpus profiling reports: structure, quality, lengths, noise, stages.

Reports take long-form inputs ``(group..., metric, value)`` or
``(stage, position, text)`` so that one implementation serves the global,
per-class and per-stage forms. Distributions are computed from a table of
``(group, value, count)`` first: it is a partial aggregate (one row per
distinct value per task leaves the map side), and the exact quantiles,
histograms and whiskers are then taken over that much smaller table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelens.functions import text as X
from pagelens.operators.common import round_half_even
from pagelens.session import materialize, run_dir, shared_dir
from pagelens.operators.features import explode_tokens

BLANK = r"\A[\t-\r\x1c-\x1f\x85\p{Z}]*\z"


# ---------------------------------------------------------------------------
# Structure and quality
# ---------------------------------------------------------------------------


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, columns, Spark SQL types and non-null counts per (split, column)."""
    parts = []
    for split, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(
            F.count(F.lit(1)).alias("__n"),
            *[F.count(F.col(f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)],
        )
        stack = ", ".join(
            f"'{f.name}', {i}, '{f.dataType.simpleString()}', __nn{i}" for i, f in enumerate(fields)
        )
        parts.append(
            counts.selectExpr(
                f"'{split}' AS split",
                f"stack({len(fields)}, {stack}) AS (column_name, position, data_type, n_non_null)",
                "__n AS n_rows",
                f"{len(fields)} AS n_columns",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "split",
        "column_name",
        F.col("position").cast("int"),
        "data_type",
        F.col("n_rows").cast("bigint"),
        F.col("n_columns").cast("int"),
        F.col("n_non_null").cast("bigint"),
    )


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls and blank strings per (split, column); a null is never blank."""
    parts = []
    for split, df in tables.items():
        fields = df.schema.fields
        aggs = []
        for i, f in enumerate(fields):
            aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"__null{i}"))
            if f.dataType.simpleString() == "string":
                aggs.append(F.count_if(F.col(f.name).rlike(BLANK)).alias(f"__blank{i}"))
            else:
                aggs.append(F.lit(0).cast("bigint").alias(f"__blank{i}"))
        stack = ", ".join(f"'{f.name}', __null{i}, __blank{i}" for i, f in enumerate(fields))
        parts.append(
            df.agg(*aggs).selectExpr(
                f"'{split}' AS split", f"stack({len(fields)}, {stack}) AS (column_name, n_null, n_blank)"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "split", "column_name", F.col("n_null").cast("bigint"), F.col("n_blank").cast("bigint")
    )


def duplicate_count(tables: dict[str, DataFrame], text: str = "body") -> DataFrame:
    """Surplus copies of the text, and surplus whole rows, per split.

    Texts are compared through their SHA-256 digest, so the shuffle carries 32
    bytes per distinct text instead of the text itself; a null text is one
    value of its own.
    """
    parts = []
    for split, df in tables.items():
        digest = F.unhex(F.sha2(F.col(text), 256))
        per_text = df.groupBy(digest.alias("__d")).agg(F.count("*").alias("__n"))
        other = [c for c in df.columns if c != text]
        per_row = df.groupBy(*other, digest.alias("__d")).agg(F.count("*").alias("__n"))
        texts = per_text.agg(F.sum("__n").alias("n_rows"), F.count("*").alias("n_distinct"))
        rows = per_row.agg(F.count("*").alias("n_whole"))
        parts.append(
            texts.select(
                F.lit(split).alias("split"),
                F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
                F.col("n_distinct").cast("bigint").alias("n_distinct"),
                rows.scalar().cast("bigint").alias("n_whole"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "split",
        "n_rows",
        "n_distinct",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_duplicates"),
        (F.col("n_rows") - F.col("n_whole")).alias("n_repeated_rows"),
    )


# ---------------------------------------------------------------------------
# Distributions
# ---------------------------------------------------------------------------


def to_long(df: DataFrame, ids: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Unpivot metric columns into ``(ids..., metric, value double)``."""
    args = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in metrics)
    return df.selectExpr(*[f"`{c}`" for c in ids], f"stack({len(metrics)}, {args}) AS (metric, value)")


def describe(long: DataFrame, group: Sequence[str], digits: int | None = 1) -> DataFrame:
    """n, mean, sample std, min, exact quartiles (linear interpolation), max.

    Null values are skipped; doubles are rounded half to even when ``digits``
    is given.
    """
    group = list(group)
    vals = long.where(F.col("value").isNotNull())
    moments = vals.groupBy(*group).agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quarts = exact_quantiles(value_counts(long, group), group, {"p25": 0.25, "median": 0.5, "p75": 0.75})
    agg = quarts.join(moments, group) if group else _one_row_join(quarts, moments)
    r = (lambda c: round_half_even(c, digits)) if digits is not None else (lambda c: c)
    return agg.select(
        *group,
        F.col("n").cast("bigint"),
        *[r(F.col(c)).alias(c) for c in ("mean", "std", "min", "p25", "median", "p75", "max")],
    )


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two one-row tables side by side through a constant key."""
    key = "__one"
    return left.withColumn(key, F.lit(0)).join(right.withColumn(key, F.lit(0)), key).drop(key)


def value_counts(long: DataFrame, group: Sequence[str], reuse: bool = False) -> DataFrame:
    """``(group..., value, c)``: how many times each non-null value occurs.

    With ``reuse``, the table is checkpointed (written to the session's
    checkpoint folder): reports read it several times, and it is small (one
    row per distinct value), while its input may be expensive to recompute.
    """
    counts = (
        long.where(F.col("value").isNotNull())
        .groupBy(*group, "value")
        .agg(F.count("*").alias("c"))
    )
    if reuse:
        from pagelens.session import shared_dir

        shared_dir(counts.sparkSession)
        counts = counts.checkpoint(eager=True)
    return counts


def box_stats(long: DataFrame, group: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers at 1.5 IQR and outlier counts per group.

    Works on the distinct-value table: quartiles come from
    :func:`exact_quantiles` (no group is gathered into one task), then the
    per-group fences (one row per group) are broadcast back to compute the
    whiskers.
    """
    group = list(group)
    vc = value_counts(long, group, reuse=True)
    quart = exact_quantiles(vc, group, {"q1": 0.25, "median": 0.5, "q3": 0.75}).withColumns(
        {
            "__lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
            "__hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
        }
    )
    fenced = vc.join(F.broadcast(quart.select(*group, "__lo", "__hi")), group)
    whiskers = fenced.groupBy(*group).agg(
        F.min(F.when(F.col("value") >= F.col("__lo"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("__hi"), F.col("value"))).alias("upper_whisker"),
        F.sum(
            F.when((F.col("value") < F.col("__lo")) | (F.col("value") > F.col("__hi")), F.col("c")).otherwise(0)
        ).alias("n_outliers"),
    )
    return quart.join(whiskers, group).select(
        *group,
        F.col("n").cast("bigint"),
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        F.col("n_outliers").cast("bigint"),
    )


def histogram(
    long: DataFrame,
    group: Sequence[str],
    bins: int,
    clip_quantile: float | None = None,
) -> DataFrame:
    """Equal-width histogram of ``value`` per group over [min, max].

    Bin i covers [lo + i*w, lo + (i+1)*w) and the last bin also holds the
    maximum; a constant range is widened by 0.5 on each side. With
    ``clip_quantile``, values are first clipped at the floor of that exact
    quantile. Mean and median describe the unclipped values. Empty bins are
    listed with 0 pages. One row per (group, bin).
    """
    group = list(group)
    if not group:
        # A constant key stands in for "the whole table" so the one-row
        # statistics can be joined back by key.
        out = histogram(long.withColumn("__all", F.lit(0)), ["__all"], bins, clip_quantile)
        return out.drop("__all")
    vc = value_counts(long, group, reuse=True)
    stats = vc.groupBy(*group).agg(
        F.min("value").alias("__min"),
        F.max("value").alias("__max"),
        (F.sum(F.col("value") * F.col("c")) / F.sum("c")).alias("mean"),
    )
    wanted = {"median": 0.5}
    if clip_quantile is not None:
        wanted["__clip"] = clip_quantile
    quants = exact_quantiles(vc, group, wanted).drop("n")
    stats = stats.join(quants, group)
    if clip_quantile is not None:
        stats = stats.withColumn("clip_limit", F.floor("__clip"))
    hi_clipped = F.least("__max", "clip_limit") if clip_quantile is not None else F.col("__max")
    lo_clipped = F.least("__min", "clip_limit") if clip_quantile is not None else F.col("__min")
    same = lo_clipped == hi_clipped
    stats = stats.withColumns(
        {
            "__lo": F.when(same, lo_clipped - 0.5).otherwise(lo_clipped),
            "__hi": F.when(same, hi_clipped + 0.5).otherwise(hi_clipped),
        }
    ).withColumn("__w", (F.col("__hi") - F.col("__lo")) / bins)

    v = F.least("value", "clip_limit") if clip_quantile is not None else F.col("value")
    # One row per group: the statistics are broadcast back to the values.
    joined = vc.join(F.broadcast(stats.select(*group, "__lo", "__w", *(["clip_limit"] if clip_quantile is not None else []))), group)
    raw = F.least(F.floor((v - F.col("__lo")) / F.col("__w")), F.lit(bins - 1)).cast("int")
    edge_lo = F.col("__lo") + raw * F.col("__w")
    edge_hi = F.col("__lo") + (raw + 1) * F.col("__w")
    idx = (
        F.when(v < edge_lo, raw - 1)
        .when((v >= edge_hi) & (raw < bins - 1), raw + 1)
        .otherwise(raw)
    )
    counted = joined.withColumn("bin", F.greatest(F.least(idx, F.lit(bins - 1)), F.lit(0))).groupBy(
        *group, "bin"
    ).agg(F.sum("c").alias("n_pages"))
    all_bins = stats.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    all_bins = all_bins.select(
        *group,
        "bin",
        (F.col("__lo") + F.col("bin") * F.col("__w")).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("__hi"))
        .otherwise(F.col("__lo") + (F.col("bin") + 1) * F.col("__w"))
        .alias("upper"),
        "mean",
        "median",
        *(["clip_limit"] if clip_quantile is not None else []),
    )
    out = all_bins.join(counted, [*group, "bin"], "left").withColumn(
        "n_pages", F.coalesce(F.col("n_pages"), F.lit(0)).cast("bigint")
    )
    cols = [*group, F.col("bin").cast("int"), "lower", "upper", "n_pages"]
    if clip_quantile is not None:
        cols.append(F.col("clip_limit").cast("bigint"))
    cols += [F.col("mean").cast("double"), F.col("median").cast("double")]
    return out.select(*cols)


def approx_quantiles(
    long: DataFrame, group: Sequence[str], quantiles: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles with rank error at most 1/accuracy of n.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so no task ever holds a group's values. Count, min and max are
    exact.
    """
    vals = long.where(F.col("value").isNotNull())
    agg = vals.groupBy(*group).agg(
        F.count("value").alias("n"),
        F.min("value").alias("min"),
        F.percentile_approx("value", list(quantiles), accuracy).alias("q"),
        F.max("value").alias("max"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select(
        *group,
        F.col("n").cast("bigint"),
        "min",
        *[F.col("q")[i].alias(n) for i, n in enumerate(names)],
        "max",
    )


# ---------------------------------------------------------------------------
# Cleaning stages
# ---------------------------------------------------------------------------

STAGES = (("Original", 0), ("Limpeza Basica", 1), ("Limpeza Completa", 2))


def stack_stages(
    df: DataFrame,
    columns: Sequence[str],
    names: Sequence[tuple[str, int]] = STAGES,
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """``(keep..., stage, position, text)``, one row per page and stage."""
    args = ", ".join(f"'{n}', {p}, `{c}`" for (n, p), c in zip(names, columns))
    return df.selectExpr(*keep, f"stack({len(columns)}, {args}) AS (stage, position, text)")


def stage_vocabulary(stacked: DataFrame, group: Sequence[str] = ("stage", "position")) -> DataFrame:
    """Exact distinct whitespace tokens and total tokens per group.

    Tokens are counted per (group, token) first, a partial aggregate that
    absorbs hot tokens map-side, then counted again per group.
    """
    group = list(group)
    tokens = explode_tokens(
        stacked.select(*group, X.whitespace_tokens("text").alias("__tok")), "__tok", "term"
    )
    per_term = tokens.groupBy(*group, "term").agg(F.count("*").alias("__n"))
    return per_term.groupBy(*group).agg(
        F.count("*").cast("bigint").alias("vocabulary"),
        F.sum("__n").cast("bigint").alias("total_tokens"),
    )


def approx_stage_vocabulary(
    stacked: DataFrame, group: Sequence[str] = ("stage", "position"), rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct tokens (relative s.d. ``rsd``) and
    exact total tokens per group, in one partial aggregation."""
    group = list(group)
    tokens = explode_tokens(
        stacked.select(*group, X.whitespace_tokens("text").alias("__tok")), "__tok", "term"
    )
    return tokens.groupBy(*group).agg(
        F.approx_count_distinct("term", rsd).cast("double").alias("vocabulary_estimate"),
        F.count("*").cast("bigint").alias("total_tokens"),
    )


def stage_token_counts(stacked: DataFrame) -> DataFrame:
    """Whitespace tokens per (page, stage); null texts skipped."""
    return stacked.where(F.col("text").isNotNull()).withColumn("n_tokens", X.count_tokens("text"))


def compare_stages(stacked: DataFrame, vocab: DataFrame | None = None) -> DataFrame:
    """Mean and median tokens and vocabulary per stage, with reductions
    against the stage at position 0, rounded to 1 dp half to even.

    Tokens are counted once and the counts written, because each figure is also
    needed for the base of the reductions. ``vocab`` is the written result of
    ``stage_vocabulary``, where there is one already.
    """
    folder = run_dir(stacked.sparkSession, "stages")
    if vocab is None:
        vocab = materialize(stage_vocabulary(stacked.where(F.col("text").isNotNull())), f"{folder}/vocabulary")
    sizes = stage_token_counts(stacked).groupBy("stage", "position", F.col("n_tokens").cast("double").alias("value"))
    sizes = materialize(sizes.agg(F.count("*").alias("c")), f"{folder}/sizes")
    means = sizes.groupBy("stage", "position").agg((F.sum(F.col("value") * F.col("c")) / F.sum("c")).alias("mean_tokens"))
    medians = exact_quantiles(sizes, ["stage", "position"], {"median_tokens": 0.5}).drop("n")
    counts = means.join(medians, ["stage", "position"])
    joined = counts.join(vocab, ["stage", "position"], "full")
    base = joined.where(F.col("position") == 0).select(
        F.col("mean_tokens").alias("__bm"), F.col("vocabulary").alias("__bv")
    )
    # The base row is a single row: inline it as scalar subqueries.
    bm = base.select("__bm").scalar()
    bv = base.select("__bv").scalar()
    return joined.select(
        "stage",
        F.col("position").cast("int"),
        round_half_even("mean_tokens", 1).alias("mean_tokens"),
        round_half_even("median_tokens", 1).alias("median_tokens"),
        F.coalesce("vocabulary", F.lit(0)).cast("bigint").alias("vocabulary"),
        round_half_even((1 - F.try_divide(F.col("mean_tokens"), bm)) * 100, 1).alias("token_reduction_pct"),
        round_half_even((1 - F.try_divide(F.coalesce("vocabulary", F.lit(0)), bv)) * 100, 1).alias(
            "vocab_reduction_pct"
        ),
    ).orderBy("position")


def mean_tokens(col: str | Column) -> Column:
    return F.avg(X.count_tokens(col))


def reduction_pct(before: Column, after: Column) -> Column:
    """(1 - after / before) x 100, null when before is 0 or null."""
    return (1 - F.try_divide(after, F.when(before != 0, before))) * 100


def token_reduction(df: DataFrame, raw: str, levels: dict[str, str], group: Sequence[str] = ()) -> DataFrame:
    """Mean whitespace tokens before (non-null raw texts) and after (all pages)
    each cleaning level, and the reduction. One aggregation pass per group."""
    group = list(group)
    aggs = [F.count("*").alias("n_pages"), mean_tokens(raw).alias("mean_before")]
    for level, col in levels.items():
        aggs.append(F.avg(F.coalesce(X.count_tokens(col), F.lit(0))).alias(f"__after_{level}"))
    agg = df.groupBy(*group).agg(*aggs)
    stack = ", ".join(f"'{lv}', `__after_{lv}`" for lv in levels)
    long = agg.selectExpr(*group, "n_pages", "mean_before", f"stack({len(levels)}, {stack}) AS (level, mean_after)")
    return long.select(
        *group,
        "level",
        F.col("n_pages").cast("bigint"),
        F.col("mean_before").cast("double"),
        F.col("mean_after").cast("double"),
        reduction_pct(F.col("mean_before"), F.col("mean_after")).alias("reduction_pct"),
    )


def quantile_coverage(df: DataFrame, group: Sequence[str], count_col: str, budget: int) -> DataFrame:
    """Exact p50/p75/p95 and max of a token count per group, and how many
    pages exceed ``budget`` tokens."""
    group = list(group)
    agg = df.groupBy(*group).agg(
        F.count("*").alias("n_pages"),
        F.max(count_col).alias("max_tokens"),
        F.count_if(F.col(count_col) > budget).alias("n_over"),
    )
    vc = df.groupBy(*group, F.col(count_col).cast("double").alias("value")).agg(F.count("*").alias("c"))
    quants = exact_quantiles(vc, group, {"p50": 0.5, "p75": 0.75, "p95": 0.95}).drop("n")
    return agg.join(quants, group).select(
        *group,
        F.col("n_pages").cast("bigint"),
        "p50",
        "p75",
        "p95",
        F.col("max_tokens").cast("bigint"),
        F.col("n_over").cast("bigint"),
        (F.col("n_over") / F.col("n_pages")).alias("share_over"),
    )


def grouped_means(
    df: DataFrame, group: str, columns: dict[str, str], digits: int
) -> DataFrame:
    """Means of several columns per group, rounded half to even."""
    return df.groupBy(group).agg(
        *[round_half_even(F.avg(src), digits).alias(out) for out, src in columns.items()]
    )


__all__ = [
    "table_profile",
    "null_counts",
    "duplicate_count",
    "to_long",
    "describe",
    "box_stats",
    "histogram",
    "approx_quantiles",
    "stack_stages",
    "stage_vocabulary",
    "approx_stage_vocabulary",
    "compare_stages",
    "token_reduction",
    "quantile_coverage",
    "grouped_means",
]


# ---------------------------------------------------------------------------
# Exact quantiles without gathering a group into one task
# ---------------------------------------------------------------------------


def exact_quantiles(vc: DataFrame, group: Sequence[str], quantiles: dict[str, float]) -> DataFrame:
    """Exact quantiles with linear interpolation from ``(group..., value, c)``.

    ``percentile`` keeps every distinct value of a group in one aggregation
    buffer, so a large group of distinct doubles lands in one task. Here the
    value table is range-partitioned on (group, value), so a large group
    spreads over many partitions; running counts inside each partition plus
    the counts of earlier partitions (a table of partitions x groups rows)
    give every value its rank interval, and the order statistics at
    floor/ceil((n - 1) q) are picked with conditional minima in one grouped,
    partial aggregation. Returns ``(group..., n, <name>...)``.
    """
    group = list(group)
    if not group:
        out = exact_quantiles(vc.withColumn("__all", F.lit(0)), ["__all"], quantiles)
        return out.drop("__all")
    from pyspark.sql import Window

    parts = int(vc.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(vc.sparkSession)
    # The running counts and the offsets must see the same partitions.
    ranged = vc.repartitionByRange(parts, *group, "value").withColumn("__pid", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("__pid", *group).orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("__before", F.coalesce(F.sum("c").over(local), F.lit(0)))
    per_part = ranged.groupBy("__pid", *group).agg(F.sum("c").alias("__tot"))
    earlier = Window.partitionBy(*group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = Window.partitionBy(*group)
    offsets = per_part.select(
        "__pid", *group,
        F.coalesce(F.sum("__tot").over(earlier), F.lit(0)).alias("__off"),
        F.sum("__tot").over(totals).alias("n"),
    )
    # One row per (partition, group).
    ranked = ranged.join(offsets, ["__pid", *group])
    ranked = ranked.withColumn("__lo", F.col("__off") + F.col("__before")).withColumn(
        "__hi", F.col("__lo") + F.col("c")
    )
    aggs = [F.first("n").alias("n")]
    for name, q in quantiles.items():
        pos = (F.col("n") - 1) * F.lit(q)
        for side, k in (("a", F.floor(pos)), ("b", F.ceil(pos))):
            hit = (F.col("__lo") <= k) & (k < F.col("__hi"))
            aggs.append(F.min(F.when(hit, F.col("value"))).alias(f"__{name}_{side}"))
        aggs.append(F.first(pos - F.floor(pos)).alias(f"__{name}_f"))
    picked = ranked.groupBy(*group).agg(*aggs)
    cols = [*group, F.col("n").cast("bigint").alias("n")]
    for name in quantiles:
        a, b, f = (F.col(f"__{name}_{x}") for x in ("a", "b", "f"))
        cols.append((a + (b - a) * f).alias(name))
    return picked.select(*cols)
