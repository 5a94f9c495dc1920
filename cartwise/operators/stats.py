"""Distribution statistics: summaries, correlations, histogram, density, box plots, fits.

Each statistic is one aggregate pass (or two, when it needs a global bound such as
a minimum first). Exact quartiles are selected over value ranges (see ``quantiles``), so
no task holds all values; ``approx`` offers ``percentile_approx``, which needs one pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.operators.quantiles import exact_quantiles
from cartwise.sources.store import stored

QUARTILES = (0.25, 0.5, 0.75)


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per column.

    One aggregate over all columns, and one over their values for the quartiles; values are
    read as double and nulls skipped.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("count"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"std{i}").alias("std"),
            F.col(f"min{i}").alias("min"),
            F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    summary = row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
    values = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])).alias("s")).select("s.*")
    joined = summary.join(exact_quantiles(values, "column_name", "value", QUARTILES), "column_name", "left")
    p25, p50, p75 = (F.col("quantiles")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75")))
    return joined.select("column_name", "count", "mean", "std", "min", p25, p50, p75, "max")


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, over rows where both are set.

    Each row is unpivoted into one ``(pair, a, b)`` row per unordered pair, and one
    grouped aggregate of centred sums runs per pair. Four aggregate columns keep the
    stage inside whole-stage codegen (one column per pair and sum would exceed Spark's
    field limit for generated code), and partial aggregation leaves one row per pair
    and task to shuffle. A pair with fewer than 2 rows or a constant side gives null;
    the diagonal is 1 exactly where defined. Results are mirrored to all ordered pairs.
    """
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    vals = [F.col(c).cast("double") for c in columns]
    unpivot = F.explode(
        F.array(*[F.struct(F.lit(k).alias("pair"), vals[i].alias("a"), vals[j].alias("b")) for k, (i, j) in enumerate(pairs)])
    )
    sums = (
        df.select(unpivot.alias("p"))
        .select("p.*")
        .groupBy("pair")
        .agg(
            F.regr_sxy("b", "a").alias("sxy"),
            F.regr_sxx("b", "a").alias("sxx"),
            F.regr_syy("b", "a").alias("syy"),
            F.regr_count("b", "a").alias("n"),
        )
    )
    # Pair index -> (column a, column b, is diagonal), as literal arrays.
    first = F.array(*[F.lit(columns[i]) for i, _ in pairs])
    second = F.array(*[F.lit(columns[j]) for _, j in pairs])
    idx = F.col("pair") + 1
    name_a, name_b = F.element_at(first, idx), F.element_at(second, idx)
    defined = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    corr = F.when(defined & (name_a == name_b), F.lit(1.0)).when(
        defined & (name_a != name_b), F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    )
    forward = F.struct(name_a.alias("col_a"), name_b.alias("col_b"), corr.alias("corr"))
    mirrored = F.struct(name_b.alias("col_a"), name_a.alias("col_b"), corr.alias("corr"))
    both = F.when(name_a == name_b, F.array(forward)).otherwise(F.array(forward, mirrored))
    return sums.select(F.explode(both).alias("s")).select("s.*")


def _range_stats(values: DataFrame, col: str) -> DataFrame:
    """One row: n, lo, hi (widened by 0.5 each way when constant), sample std."""
    stats = values.agg(
        F.count(col).alias("n"),
        F.min(col).cast("double").alias("vmin"),
        F.max(col).cast("double").alias("vmax"),
        F.stddev_samp(F.col(col).cast("double")).alias("sd"),
    ).where(F.col("n") > 0)
    same = F.col("vmin") == F.col("vmax")
    return stats.select(
        "n",
        "sd",
        "vmin",
        "vmax",
        F.when(same, F.col("vmin") - 0.5).otherwise(F.col("vmin")).alias("lo"),
        F.when(same, F.col("vmax") + 0.5).otherwise(F.col("vmax")).alias("hi"),
    )


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width bins over [min, max]; the last bin includes the maximum; empty bins kept."""
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = _range_stats(values, "v")
    rng = stats.select(F.struct("lo", "hi")).scalar()
    lo, hi = rng["lo"], rng["hi"]
    counted = (
        values.select(F.least(F.floor((F.col("v") - lo) * F.lit(bins) / (hi - lo)) + 1, F.lit(bins)).cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    grid = stats.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return grid.join(counted, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_start"),
        (F.col("lo") + F.col("bin") * w).alias("bin_end"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def kernel_density(df: DataFrame, col: str, points: int = 200, bins: int = 20) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min to max (Scott bandwidth).

    Values are first counted per distinct value; each distinct value then meets every
    grid point through one explode, and one grouped sum per grid point follows, so no
    pair of rows is ever formed. ``scaled`` multiplies by n x bin width, the
    histogram's count scale. The one-row statistics are read as a scalar subquery;
    there is no output when the bandwidth is undefined.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = _range_stats(values, "v").where((F.col("n") >= 2) & (F.col("sd") > 0))
    stats = stats.withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    st = stats.select(F.struct("n", "h", "vmin", "vmax", "lo", "hi")).scalar()
    vc = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    grid = vc.select(
        "v", "c", st.alias("st"), F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")
    ).where(F.col("st.h").isNotNull())
    step = (F.col("st.vmax") - F.col("st.vmin")) / F.lit(points - 1)
    g = F.col("st.vmin") + F.col("i") * step
    z = (g - F.col("v")) / F.col("st.h")
    per = grid.groupBy("i").agg(
        F.first("st").alias("st"), F.first(g).alias("g"), F.sum(F.col("c") * F.exp(-(z * z) / 2)).alias("k")
    )
    norm = F.col("st.n") * F.col("st.h") * F.lit(math.sqrt(2 * math.pi))
    width = (F.col("st.hi") - F.col("st.lo")) / F.lit(bins)
    return per.select(
        (F.col("i") + 1).cast("int").alias("point"),
        F.col("g").alias("age_value"),
        (F.col("k") / norm).alias("density"),
        (F.col("k") / norm * F.col("st.n") * width).alias("scaled"),
    )


def box_fences(df: DataFrame, key: str, value: str, quartiles: Column | None = None) -> DataFrame:
    """Per key: n, q1, median, q3, iqr and the 1.5 IQR fences (exact interpolated quartiles).

    The fences are stored, so their size is known before rows are joined to them: few keys are
    broadcast, and the rows of a key need not meet in one task.
    """
    known = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    if quartiles is None:
        counts = known.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        summary = counts.join(exact_quantiles(known, key, value, QUARTILES).withColumnRenamed("quantiles", "__q"), key)
    else:
        summary = known.groupBy(key).agg(F.count(F.lit(1)).alias("n"), quartiles.alias("__q"))
    per = (
        summary.select(key, "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"))
    )
    iqr = F.col("q3") - F.col("q1")
    return stored(per.withColumns({"iqr": iqr, "__low": F.col("q1") - 1.5 * iqr, "__high": F.col("q3") + 1.5 * iqr}), "fences")


def box_stats(df: DataFrame, fences: DataFrame, key: str, value: str) -> DataFrame:
    """Whiskers (furthest values inside the fences) and outlier counts per key."""
    from cartwise.operators.joins import attach_small

    rows = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(key, value)
    joined = attach_small(rows, fences.select(key, "__low", "__high"), key)
    v = F.col(value)
    inside = (v >= F.col("__low")) & (v <= F.col("__high"))
    agg = joined.groupBy(key).agg(
        F.min(F.when(inside, v)).alias("lower_whisker"),
        F.max(F.when(inside, v)).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"),
    )
    return fences.join(agg, key, "left").select(
        key, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
        F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers"),
    )


def outlier_rows(df: DataFrame, fences: DataFrame, key: str, value: str) -> DataFrame:
    """The rows beyond their key's fences, with side 'low' or 'high'."""
    from cartwise.operators.joins import attach_small

    rows = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    joined = attach_small(rows, fences.select(key, "__low", "__high"), key)
    v = F.col(value)
    side = F.when(v < F.col("__low"), F.lit("low")).when(v > F.col("__high"), F.lit("high"))
    return joined.withColumn("side", side).where(F.col("side").isNotNull()).drop("__low", "__high")


def seeded_sample(df: DataFrame, n: int = 1000, seed: int = 42, id_col: str = "customer_id") -> DataFrame:
    """Exactly min(n, rows) rows without replacement, each equally likely, repeatable.

    Rows are ordered by a seeded hash of the id and the first n kept: a bounded top-k
    per task, not a global sort.
    """
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    return df.withColumn("__h", h).orderBy("__h", id_col).limit(n).drop("__h")


def linear_fit_sums(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row of regression sums over rows where both are set: n, means, Sxx, Syy, Sxy."""
    xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
    return df.agg(
        F.regr_count(yv, xv).alias("n"),
        F.regr_avgx(yv, xv).alias("mean_x"),
        F.regr_avgy(yv, xv).alias("mean_y"),
        F.regr_sxx(yv, xv).alias("sxx"),
        F.regr_syy(yv, xv).alias("syy"),
        F.regr_sxy(yv, xv).alias("sxy"),
        F.min(F.when(yv.isNotNull(), xv)).alias("min_x"),
        F.max(F.when(yv.isNotNull(), xv)).alias("max_x"),
    )


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line of y on x: n, slope, intercept, r2 (null when undefined)."""
    s = linear_fit_sums(df, x, y)
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    return s.select(
        F.col("n").cast("bigint").alias("n"),
        slope.alias("slope"),
        F.when(ok, F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        F.when(ok & (F.col("syy") > 0), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias("r2"),
    )


def confidence_band(df: DataFrame, x: str, y: str, points: int = 100, z: float = 1.96) -> DataFrame:
    """Analytic 95% band of the least-squares line on ``points`` x values from min to max."""
    s = linear_fit_sums(df, x, y).where((F.col("n") >= 3) & (F.col("sxx") > 0))
    slope = F.col("sxy") / F.col("sxx")
    s = s.select(
        "*",
        slope.alias("slope"),
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        F.sqrt(F.greatest((F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")) / (F.col("n") - 2), F.lit(0.0)))
        .alias("s"),
    )
    grid = s.select("*", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    xg = F.col("min_x") + (F.col("point") - 1) * (F.col("max_x") - F.col("min_x")) / F.lit(points - 1)
    fit = F.col("intercept") + F.col("slope") * F.col("age_value")
    half = F.lit(z) * F.col("s") * F.sqrt(
        F.lit(1.0) / F.col("n") + F.pow(F.col("age_value") - F.col("mean_x"), 2) / F.col("sxx")
    )
    return (
        grid.withColumn("age_value", xg)
        .select(F.col("point").cast("int").alias("point"), "age_value", fit.alias("fit"), (fit - half).alias("lower"),
                (fit + half).alias("upper"))
    )


def bootstrap_band(
    sample: DataFrame,
    x: str,
    y: str,
    resamples: int = 1000,
    points: int = 100,
    seed: int = 42,
    id_col: str = "customer_id",
) -> DataFrame:
    """Percentile bootstrap band of the least-squares line over a bounded sample.

    Each resample draws as many rows as the sample, with replacement: draws are rows
    of ``range(resamples x size)`` that pick a sample row by a seeded random index,
    joined to the indexed sample. One grouped regression per resample follows, then
    the 2.5th and 97.5th percentiles of the fitted values at each grid point.
    """
    from pyspark.sql import Window

    spark = sample.sparkSession
    pts = sample.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        id_col, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
    # The sample is bounded (a seeded sample of fixed size), so indexing it is cheap.
    indexed = pts.withColumn("idx", F.row_number().over(Window.orderBy(id_col)) - 1)
    size = indexed.count()
    if size < 3:
        return spark.createDataFrame([], "point int, age_value double, fit double, lower double, upper double")
    draws = spark.range(resamples * size).select(
        (F.col("id") / size).cast("long").alias("b"),
        F.floor(F.rand(seed) * size).cast("long").alias("idx"),
    )
    fits = (
        draws.join(F.broadcast(indexed), "idx")
        .groupBy("b")
        .agg(F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"))
        .where(F.col("slope").isNotNull())
    )
    full = linear_fit(indexed, "x", "y").select(F.col("slope").alias("fs"), F.col("intercept").alias("fi"))
    # The full-sample line and the x range are one-row aggregates, read as scalars;
    # each resample's line is evaluated at every grid point by one explode per fit.
    line = full.select(F.struct("fs", "fi")).scalar()
    rng = indexed.agg(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi"))).scalar()
    at_point = (
        fits.select("slope", "intercept", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
        .withColumn("age_value", rng["lo"] + (F.col("point") - 1) * (rng["hi"] - rng["lo"]) / F.lit(points - 1))
    )
    vals = at_point.select(
        "point",
        "age_value",
        line["fs"].alias("fs"),
        line["fi"].alias("fi"),
        (F.col("intercept") + F.col("slope") * F.col("age_value")).alias("v"),
    )
    q = F.percentile("v", F.array(F.lit(0.025), F.lit(0.975)))
    return vals.groupBy("point", "age_value", "fs", "fi").agg(q.alias("q")).select(
        F.col("point").cast("int").alias("point"),
        "age_value",
        (F.col("fi") + F.col("fs") * F.col("age_value")).alias("fit"),
        F.col("q")[0].alias("lower"),
        F.col("q")[1].alias("upper"),
    )
