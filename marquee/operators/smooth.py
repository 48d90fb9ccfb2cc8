"""Local regression, straight lines, confidence bands and bootstrap errors of both.

All fits run as Spark jobs over tables of points, with optional group columns so
that many series (bootstrap replicates, spans) are fitted in one plan.

LOESS (degree 1, tricube weights; Cleveland 1979). For a target x0, with point
weights w (multiplicities, 1 by default) and q = max(1, floor(span * W)):

* h is the smallest distance at which the weight of points within h reaches q;
* u = (x - x0) / h and the fit weight is w * (1 - |u|^3)^3 for |u| < 1;
* with S_k = sum(weight * u^k) and R_k = sum(weight * u^k * y), the fitted value
  is (S2 R0 - S1 R1) / (S0 S2 - S1^2), or R0 / S0 when the weighted spread of x
  is zero, or the mean y at x0 when h = 0.

Working in u keeps the sums well conditioned when x is near 1e9.

Only neighbours are paired with a target: sorted by x, every point covers an
interval of cumulative weight, and the points that can matter for a target at
cumulative position ``pos`` are those overlapping (pos - q, pos + q). Points and
targets meet through an equi-join on blocks of q units of cumulative weight,
so the work is about 3 q pairs per target instead of all pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.joins import materialize
from marquee.operators.profile import global_rank

SINGULAR_TOLERANCE = 1e-10


def _span_col(span: float | str) -> Column:
    return F.col(span) if isinstance(span, str) else F.lit(float(span))


def _weighted_pairs(points: DataFrame, targets: DataFrame, span: float | str, x: str, y: str, group: list[str],
                    weight: str | None, target_x: str) -> DataFrame:
    """Each target with the points near it: _x0, _x, _y, _w, distance _d, bandwidth _h, _u and kernel weight _k."""
    if isinstance(span, str) and span not in group:
        raise ValueError("a span column must be one of the group columns")
    pts = points.select(*group, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"),
                        (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("_w"))
    tg = targets.select(*group, F.col(target_x).cast("double").alias("_x0")).distinct()

    # Position of points and targets along the cumulative weight of the sorted points.
    # The window holds one series: its length is the number of distinct x values.
    marked = (pts.select(*group, "_x", "_y", "_w", F.lit(1).alias("_kind"))
              .unionByName(tg.select(*group, F.col("_x0").alias("_x"), F.lit(None).cast("double").alias("_y"),
                                     F.lit(0.0).alias("_w"), F.lit(0).alias("_kind"))))
    by_x = Window.partitionBy(*group).orderBy("_x", "_kind", "_y")
    marked = (marked
              .withColumn("_cw", F.sum("_w").over(by_x.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_total", F.sum("_w").over(Window.partitionBy(*group)))
              .withColumn("_q", F.least(F.col("_total"),
                                        F.greatest(F.lit(1.0), F.floor(_span_col(span) * F.col("_total"))))))

    point_rows = marked.where(F.col("_kind") == 1).select(
        *group, "_x", "_y", "_w", "_q",
        F.floor((F.col("_cw") - F.col("_w")) / F.col("_q")).cast("bigint").alias("_b_first"),
        F.explode(F.sequence(F.floor((F.col("_cw") - F.col("_w")) / F.col("_q")).cast("bigint"),
                             (F.ceil(F.col("_cw") / F.col("_q")) - 1).cast("bigint"))).alias("_block"),
        F.col("_cw").alias("_p_end"))
    target_rows = marked.where(F.col("_kind") == 0).select(
        *group, F.col("_x").alias("_x0"), F.col("_cw").alias("_pos"), "_q",
        F.floor((F.col("_cw") - F.col("_q")) / F.col("_q")).cast("bigint").alias("_t_first"),
        F.explode(F.sequence(F.floor((F.col("_cw") - F.col("_q")) / F.col("_q")).cast("bigint"),
                             (F.ceil((F.col("_cw") + F.col("_q")) / F.col("_q")) - 1).cast("bigint"))).alias("_block"))
    pairs = (target_rows.join(point_rows.drop("_q"), group + ["_block"])
             .where((F.col("_p_end") > F.col("_pos") - F.col("_q"))
                    & (F.col("_p_end") - F.col("_w") < F.col("_pos") + F.col("_q"))
                    & (F.col("_block") == F.greatest(F.col("_b_first"), F.col("_t_first"))))
             .withColumn("_d", F.abs(F.col("_x") - F.col("_x0"))))

    # Bandwidth: the distance at which the cumulative weight of the nearest points
    # reaches q. Both windows and the sums below share the (group, x0) partitioning,
    # so the pairs are shuffled once.
    by_dist = Window.partitionBy(*group, "_x0").orderBy("_d")
    per_target = Window.partitionBy(*group, "_x0")
    reach = F.sum("_w").over(by_dist.rangeBetween(Window.unboundedPreceding, 0))
    fit = pairs.withColumn("_reach", reach)
    fit = fit.withColumn("_h", F.coalesce(
        F.min(F.when(F.col("_reach") >= F.col("_q") - 1e-9, F.col("_d"))).over(per_target),
        F.max("_d").over(per_target)))
    u = F.when(F.col("_h") > 0, (F.col("_x") - F.col("_x0")) / F.col("_h"))
    tri = F.when(F.abs(u) < 1, F.pow(1 - F.pow(F.abs(u), 3), 3)).otherwise(F.lit(0.0)) * F.col("_w")
    return fit.withColumn("_u", u).withColumn("_k", tri)


def loess(points: DataFrame, targets: DataFrame, span: float | str, x: str = "x", y: str = "y",
          group: list[str] | None = None, weight: str | None = None,
          target_x: str = "x0") -> DataFrame:
    """Fitted values at ``targets``: columns (*group, target_x, fitted).

    ``points`` holds (*group, x, y[, weight]); ``targets`` holds (*group, target_x).
    ``span`` is a number or the name of a column of ``points`` constant per group.
    """
    group = list(group or [])
    fit = _weighted_pairs(points, targets, span, x, y, group, weight, target_x)
    sums = fit.groupBy(*group, "_x0").agg(
        F.first("_h").alias("_h"),
        F.sum("_k").alias("s0"),
        F.sum(F.col("_k") * F.col("_u")).alias("s1"),
        F.sum(F.col("_k") * F.col("_u") * F.col("_u")).alias("s2"),
        F.sum(F.col("_k") * F.col("_y")).alias("r0"),
        F.sum(F.col("_k") * F.col("_u") * F.col("_y")).alias("r1"),
        (F.sum(F.when(F.col("_d") == 0, F.col("_w") * F.col("_y")))
         / F.sum(F.when(F.col("_d") == 0, F.col("_w")))).alias("_at_x0"),
        (F.sum(F.when(F.col("_d") <= F.col("_h"), F.col("_w") * F.col("_y")))
         / F.sum(F.when(F.col("_d") <= F.col("_h"), F.col("_w")))).alias("_flat"),
    )
    det = F.col("s0") * F.col("s2") - F.col("s1") * F.col("s1")
    fitted = (F.when(F.col("_h") == 0, F.col("_at_x0"))
              .when(det > F.lit(SINGULAR_TOLERANCE) * F.col("s0") * F.col("s0"),
                    (F.col("s2") * F.col("r0") - F.col("s1") * F.col("r1")) / det)
              # All neighbours may lie at the bandwidth itself, where the weights are 0.
              .when(F.col("s0") == 0, F.col("_flat"))
              .otherwise(F.col("r0") / F.col("s0")))
    return sums.select(*group, F.col("_x0").alias(target_x), fitted.alias("fitted"))


def smoother_weights(points: DataFrame, targets: DataFrame, span: float) -> DataFrame:
    """The rows of the LOESS smoother matrix: (x0, x, l), l being the weight of each single point at x.

    ``points`` holds x once each, with the number n of points there; ``targets``
    holds x0. A fitted value is the sum of l * y over all points. Targets without
    any weighted point have no row.
    """
    fit = _weighted_pairs(points.withColumn("_none", F.lit(0.0)), targets, span, "x", "_none", [], "n", "x0")
    target = Window.partitionBy("_x0")
    s0, s1, s2 = (F.sum(F.col("_k") * F.pow("_u", F.lit(power))).over(target) for power in range(3))
    kernel = F.col("_k") / F.col("_w")
    det = F.col("s0") * F.col("s2") - F.col("s1") * F.col("s1")
    l = (F.when(F.col("_h") == 0, F.when(F.col("_d") == 0, 1 / F.col("_w")))
         .when(F.col("s0") > 0, F.when(det > F.lit(SINGULAR_TOLERANCE) * F.col("s0") * F.col("s0"),
                                       kernel * (F.col("s2") - F.col("s1") * F.col("_u")) / det).otherwise(kernel / F.col("s0"))))
    return (fit.withColumns({"s0": s0, "s1": s1, "s2": s2})
            .select(F.col("_x0").alias("x0"), F.col("_x").alias("x"), l.alias("l")).where("l <> 0"))


def line_fit(points: DataFrame, x: str = "x", y: str = "y", group: list[str] | None = None) -> DataFrame:
    """Ordinary least squares per group: n_points, intercept, slope, r2.

    slope and intercept are null when x has no spread; r2 is also null when y has none.
    """
    group = list(group or [])
    vx, vy, cxy = F.var_pop(x), F.var_pop(y), F.covar_pop(x, y)
    slope = F.when(vx > 0, cxy / vx)
    return points.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_points"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        slope.alias("slope"),
        F.when((vx > 0) & (vy > 0), cxy * cxy / (vx * vy)).alias("r2"),
    )


# ---- Student t quantile (scalar, for confidence bands) ----------------------

def _betacf(a: float, b: float, x: float) -> float:
    tiny, eps = 1e-300, 3e-16
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def _reg_incomplete_beta(a: float, b: float, x: float) -> float:
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x)
    if x < (a + 1) / (a + b + 2):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1 - x) / b


def t_cdf(t: float, df: float) -> float:
    x = df / (df + t * t)
    tail = 0.5 * _reg_incomplete_beta(df / 2.0, 0.5, x)
    return 1.0 - tail if t >= 0 else tail


def t_quantile(p: float, df: float) -> float:
    """Quantile of Student's t with ``df`` degrees of freedom, by bisection."""
    lo, hi = -1e3, 1e3
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def confidence_band(spark: SparkSession, points: DataFrame, grid: int = 80, level: float = 0.95,
                    x: str = "x", y: str = "y") -> DataFrame:
    """Fitted line and confidence band of the mean on an even grid of x.

    Columns k, x, fitted, se_fit, lower, upper; all but k and x are null when
    there are fewer than three points or x has no spread.
    """
    stats = points.agg(
        F.count(F.lit(1)).alias("n"), F.min(x).alias("xmin"), F.max(x).alias("xmax"),
        F.avg(x).alias("xbar"), F.avg(y).alias("ybar"),
        (F.var_pop(x) * F.count(F.lit(1))).alias("sxx"),
        (F.covar_pop(x, y) * F.count(F.lit(1))).alias("sxy"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("syy")).first()
    n = stats["n"]
    ok = n is not None and n >= 3 and stats["sxx"] is not None and stats["sxx"] > 0
    tq = t_quantile(1 - (1 - level) / 2, n - 2) if ok else None
    def lit(v):
        return F.lit(None).cast("double") if v is None else F.lit(float(v))

    rows = (spark.range(1, grid + 1).select(F.col("id").cast("int").alias("k"))
            .withColumn("x", lit(stats["xmin"]) + (F.col("k") - 1) * (lit(stats["xmax"]) - lit(stats["xmin"]))
                        / F.lit(grid - 1))
            .withColumn("n", F.lit(int(n or 0)))
            .withColumn("xbar", lit(stats["xbar"])).withColumn("ybar", lit(stats["ybar"]))
            .withColumn("sxx", lit(stats["sxx"])).withColumn("sxy", lit(stats["sxy"]))
            .withColumn("syy", lit(stats["syy"])).withColumn("tq", lit(tq))
            .withColumn("ok", F.lit(bool(ok))))
    slope = F.col("sxy") / F.col("sxx")
    s2 = (F.col("syy") - slope * F.col("sxy")) / (F.col("n") - 2)
    fitted = F.col("ybar") + slope * (F.col("x") - F.col("xbar"))
    se = F.sqrt(F.greatest(s2, F.lit(0.0))) * F.sqrt(
        1 / F.col("n") + F.pow(F.col("x") - F.col("xbar"), 2) / F.col("sxx"))
    return rows.select(
        "k", "x",
        F.when(F.col("ok"), fitted).alias("fitted"),
        F.when(F.col("ok"), se).alias("se_fit"),
        F.when(F.col("ok"), fitted - F.col("tq") * se).alias("lower"),
        F.when(F.col("ok"), fitted + F.col("tq") * se).alias("upper"))


def loess_band(spark: SparkSession, points: DataFrame, span: float, grid: int = 80, level: float = 0.95,
               x: str = "x", y: str = "y") -> DataFrame:
    """LOESS curve and its confidence band on an even grid of x: k, x, fitted, se_fit, lower, upper.

    With L the smoother matrix and D = (I - L)(I - L)', the residual variance is
    RSS / tr(D) and has tr(D)^2 / tr(D^2) degrees of freedom (Cleveland and Devlin
    1988). Points that share x share their rows of L, so D is built from one row and
    one column for each distinct x; its cost grows with the cube of their number.
    Without degrees of freedom there is no band, and no curve where no point has
    weight.
    """
    at = materialize(points.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).groupBy("x")
                     .agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("y"), (F.var_pop("y") * F.count(F.lit(1))).alias("ss")))
    rows = materialize(smoother_weights(at, at.select(F.col("x").alias("x0")), span))
    curve = rows.join(at, "x").groupBy("x0").agg(F.sum(F.col("n") * F.col("l") * F.col("y")).alias("fitted"))
    fit = at.join(curve.withColumnRenamed("x0", "x"), "x", "left").agg(
        F.sum("n").alias("n"), F.min("x").alias("low"), F.max("x").alias("high"),
        F.sum(F.col("ss") + F.col("n") * F.pow(F.col("y") - F.col("fitted"), 2)).alias("rss")).first()

    # D - I for each pair of distinct x, a <= b: L L' - L - L'.
    left = rows.join(at.select("x", "n"), "x").select("x", F.col("x0").alias("a"), (F.col("l") * F.col("n")).alias("nl"))
    product = left.join(rows.select("x", F.col("x0").alias("b"), "l"), "x").where("a <= b").select("a", "b", (F.col("nl") * F.col("l")).alias("e"))
    once = rows.select(F.least("x0", "x").alias("a"), F.greatest("x0", "x").alias("b"),
                       F.when(F.col("x0") == F.col("x"), -2 * F.col("l")).otherwise(-F.col("l")).alias("e"))
    cells = (product.union(once).groupBy("a", "b").agg(F.sum("e").alias("e"))
             .join(at.select(F.col("x").alias("a"), F.col("n").alias("na")), "a").join(at.select(F.col("x").alias("b"), F.col("n").alias("nb")), "b"))
    diagonal = F.when(F.col("a") == F.col("b"), F.col("na") * F.col("e")).otherwise(0.0)
    squares = F.col("na") * F.col("nb") * F.col("e") * F.col("e") * F.when(F.col("a") == F.col("b"), 1).otherwise(2)
    traces = cells.agg(F.sum(diagonal).alias("one"), F.sum(2 * diagonal + squares).alias("two")).first()
    trace, trace_of_square = (fit["n"] or 0) + (traces["one"] or 0.0), (fit["n"] or 0) + (traces["two"] or 0.0)
    known = trace >= 1e-6 and fit["rss"] is not None
    scale = math.sqrt(fit["rss"] / trace) if known else None
    reach = t_quantile(1 - (1 - level) / 2, trace ** 2 / trace_of_square) if known else None

    low, high = (F.lit(fit[c]).cast("double") for c in ("low", "high"))
    places = spark.range(1, grid + 1).select(F.col("id").cast("int").alias("k"),
                                             (low + (F.col("id") - 1) * (high - low) / F.lit(grid - 1)).alias("x0"))
    places = materialize(places)
    found = (smoother_weights(at, places.where("x0 IS NOT NULL").select("x0"), span).join(at, "x").groupBy("x0")
             .agg(F.sum(F.col("n") * F.col("l") * F.col("y")).alias("fitted"), F.sqrt(F.sum(F.col("n") * F.col("l") * F.col("l"))).alias("length")))
    se = F.lit(scale).cast("double") * F.col("length")
    width = F.lit(reach).cast("double") * se
    return places.join(found, "x0", "left").select("k", F.col("x0").alias("x"), "fitted", se.alias("se_fit"),
                                                   (F.col("fitted") - width).alias("lower"), (F.col("fitted") + width).alias("upper"))


# ---- bootstrap span tuning --------------------------------------------------

def default_spans(count: int = 10, lo: float = 0.15, hi: float = 0.65) -> list[float]:
    return [lo + k * (hi - lo) / (count - 1) for k in range(count)]


def bootstrap_span_scores(spark: SparkSession, points: DataFrame, spans: list[float], reps: int = 25,
                          seed: int = 1, x: str = "x", y: str = "y") -> DataFrame:
    """Out-of-bag error of LOESS per span over ``reps`` bootstrap resamples.

    Resample r draws n point indices with replacement from hash(seed, r, j) for
    j < n; drawn points are fitted with their multiplicities and the points never
    drawn are scored. Returns span, rmse, r2, mae (means over replicates).
    """
    # The weekly series is bounded by the time span, so one ordered window is small.
    indexed = points.select(F.col(x).alias("x"), F.col(y).alias("y")).withColumn(
        "_idx", F.row_number().over(Window.orderBy("x")) - 1)
    n = indexed.count()
    draws = (spark.range(reps * n)
             .select((F.col("id") / F.lit(n)).cast("bigint").alias("rep"),
                     F.pmod(F.xxhash64(F.lit(seed), (F.col("id") / F.lit(n)).cast("bigint"),
                                       F.pmod(F.col("id"), F.lit(n))), F.lit(n)).alias("_idx"))
             .groupBy("rep", "_idx").agg(F.count(F.lit(1)).alias("mult")))
    span_arr = F.array(*[F.lit(float(s)) for s in spans])
    in_bag = (indexed.join(draws, "_idx")
              .withColumn("span", F.explode(span_arr)))
    out_bag = (indexed.withColumn("rep", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(reps - 1).cast("bigint"))))
               .join(draws, ["rep", "_idx"], "left_anti")
               .withColumn("span", F.explode(span_arr)))
    fitted = loess(in_bag, out_bag.select("rep", "span", F.col("x").alias("x0")), "span", "x", "y",
                   group=["rep", "span"], weight="mult")
    scored = out_bag.join(fitted.withColumnRenamed("x0", "x"), ["rep", "span", "x"])
    per_rep = scored.groupBy("rep", "span").agg(
        F.sqrt(F.avg(F.pow(F.col("y") - F.col("fitted"), 2))).alias("rmse"),
        F.avg(F.abs(F.col("y") - F.col("fitted"))).alias("mae"),
        F.pow(F.corr("y", "fitted"), 2).alias("r2"))
    return per_rep.groupBy("span").agg(F.avg("rmse").alias("rmse"), F.avg("r2").alias("r2"),
                                       F.avg("mae").alias("mae"))


def bootstrap_line_scores(points: DataFrame, reps: int = 25, x: str = "x", y: str = "y") -> DataFrame:
    """Out-of-bag error of the least-squares line over ``reps`` bootstrap resamples.

    One row: n_points, n_resamples, and the means of rmse, mae and r2. The points are
    numbered from 0 by x. Draw j of resample b is the MD5 of the text ``b:j`` (its
    first 15 hexadecimal digits) modulo their number. Sums per resample give its line;
    resamples with fewer than two distinct drawn x, or without a point left to test, don't
    count. ``r2`` leaves out those where either side has no spread.
    """
    spark = points.sparkSession
    numbered = materialize(global_rank(points.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")),
                                       [F.col("x").asc(), F.col("y").asc()], "place"))
    n = numbered.count()
    b, j = F.floor(F.col("id") / F.lit(max(n, 1))) + 1, F.col("id") % F.lit(max(n, 1)) + 1
    number = F.conv(F.substring(F.md5(F.concat_ws(":", b.cast("string"), j.cast("string")).cast("binary")), 1, 15), 16, 10).cast("bigint")
    draws = (spark.range(reps * n).select(b.alias("b"), (number % F.lit(max(n, 1)) + 1).alias("place"))
             .groupBy("b", "place").agg(F.count(F.lit(1)).alias("times")))
    every = numbered.withColumn("b", F.explode(F.sequence(F.lit(1), F.lit(reps)).cast("array<bigint>"))).join(draws, ["b", "place"], "left")

    # Sums around the mean of all points: x and y may be large.
    center = numbered.agg(F.avg("x").alias("x"), F.avg("y").alias("y")).first()
    every = materialize(every.select("b", "times", (F.col("x") - F.lit(center["x"])).alias("x"), (F.col("y") - F.lit(center["y"])).alias("y")))
    w, px, py = F.col("times"), F.col("x"), F.col("y")
    sums = every.where("times IS NOT NULL").groupBy("b").agg(
        F.sum(w).alias("s"), F.sum(w * px).alias("sx"), F.sum(w * py).alias("sy"), F.sum(w * px * px).alias("sxx"),
        F.sum(w * px * py).alias("sxy"), F.min("x").alias("low"), F.max("x").alias("high")).where("low < high")
    slope = (F.col("s") * F.col("sxy") - F.col("sx") * F.col("sy")) / (F.col("s") * F.col("sxx") - F.col("sx") * F.col("sx"))
    lines = sums.select("b", slope.alias("slope"), ((F.col("sy") - slope * F.col("sx")) / F.col("s")).alias("intercept"))
    tested = every.where("times IS NULL").join(lines, "b").withColumn("fitted", F.col("intercept") + F.col("slope") * px)
    spread = (F.min("y") < F.max("y")) & (F.min("fitted") < F.max("fitted"))
    scores = tested.groupBy("b").agg(F.sqrt(F.avg(F.pow(py - F.col("fitted"), 2))).alias("rmse"), F.avg(F.abs(py - F.col("fitted"))).alias("mae"),
                                     F.when(spread, F.pow(F.corr("y", "fitted"), 2)).alias("r2"))
    return scores.agg(F.lit(n).cast("bigint").alias("n_points"), F.count(F.lit(1)).alias("n_resamples"),
                      F.avg("rmse").alias("rmse"), F.avg("mae").alias("mae"), F.avg("r2").alias("r2"))


def best_span(scores: DataFrame) -> float:
    """Span with the lowest mean out-of-bag RMSE; ties go to the smaller span."""
    row = scores.orderBy(F.bround("rmse", 10), "span").select("span").first()
    return float(row["span"])
