"""Two-sample and goodness-of-fit tests as Spark aggregations.

Each test reduces its samples to a few sums per comparison (``by`` keys), so
many metrics, iterations or replicates are tested in one job. Special
functions come from Apache Commons Math, which ships with Spark, and are
evaluated only on the aggregated rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.ranks import prefix_sums, ranges_for
from feedpulse.session import checkpoint_root

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b); NULL when any argument is NULL."""
    call = F.call_function("reflect", F.lit(_BETA), F.lit("regularizedBeta"),
                           x.cast("double"), a.cast("double"), b.cast("double")).cast("double")
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), call)


def erfc(x: Column) -> Column:
    """Complementary error function; NULL for NULL input."""
    call = F.call_function("reflect", F.lit(_ERF), F.lit("erfc"), x.cast("double")).cast("double")
    return F.when(x.isNotNull(), call)


def chi_square_p(x: Column, df: Column) -> Column:
    """P(X >= x) for a chi-square variable with ``df`` degrees of freedom; NULL for NULL input or no freedom."""
    call = F.call_function("reflect", F.lit(_GAMMA), F.lit("regularizedGammaQ"),
                           (df / 2.0).cast("double"), (x / 2.0).cast("double")).cast("double")
    return F.when(x.isNotNull() & (df > 0), call)


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    p = regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5))
    return F.when(p.isNotNull(), F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def welch_from_moments(df: DataFrame) -> DataFrame:
    """Add t, df and p from columns n_a, n_b, mean_a, mean_b, var_a, var_b.

    All three are NULL when either sample has fewer than 2 values or both
    variances are 0.
    """
    va = F.col("var_a") / F.col("n_a")
    vb = F.col("var_b") / F.col("n_b")
    se2 = va + vb
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & (se2 > 0)
    t = F.when(ok, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(se2))
    dof = F.when(ok, se2 * se2 / (va * va / (F.col("n_a") - 1) + vb * vb / (F.col("n_b") - 1)))
    return (df.withColumn("t", t).withColumn("df", dof)
              .withColumn("p_value", student_t_two_sided_p(F.col("t"), F.col("df"))))


def welch_test(df: DataFrame, value: str, group: str, a, b, by: Sequence[str] = (),
               extra: Sequence[Column] = ()) -> DataFrame:
    """Two-sided unequal-variance t-test of ``value`` between groups ``a`` and ``b``.

    One row per ``by`` key: n_a, n_b, mean_a, mean_b, var_a, var_b, t, df, p_value,
    and any ``extra`` aggregates, computed in the same pass. NULL values are left out.
    """
    v, g = F.col(value), F.col(group)
    in_a, in_b = (g == F.lit(a)) & v.isNotNull(), (g == F.lit(b)) & v.isNotNull()
    moments = df.groupBy(*by).agg(
        F.count_if(in_a).alias("n_a"), F.count_if(in_b).alias("n_b"),
        F.avg(F.when(in_a, v)).alias("mean_a"), F.avg(F.when(in_b, v)).alias("mean_b"),
        F.var_samp(F.when(in_a, v)).alias("var_a"), F.var_samp(F.when(in_b, v)).alias("var_b"), *extra)
    return welch_from_moments(moments)


def mixture_p(effect: Column, variance: Column, tau: float) -> Column:
    """Inverse likelihood ratio, at most 1, of an effect against none, mixed over normal effects of spread ``tau``.

    Its smallest value over any number of looks at growing data is a valid p-value (the
    mixture sequential probability ratio test). Without a positive variance it is 1.
    """
    both = variance + tau * tau
    inverse = F.sqrt(both / variance) * F.exp(-effect * effect * tau * tau / (2 * variance * both))
    return F.when(variance > 0, F.least(F.lit(1.0), inverse)).otherwise(1.0)


def mann_whitney_u(df: DataFrame, value: str, group: str, a, b, by: Sequence[str] = ()) -> DataFrame:
    """Two-sided Mann-Whitney U test with tie and continuity correction.

    One row per ``by`` key: n_a, n_b, u (U of sample ``a``, ties count half),
    tie_term = sum(t^3 - t) over tie groups, sigma, z and p_value (normal
    approximation; z and p NULL when sigma is 0). Equal doubles tie exactly.
    """
    by = list(by)
    v, g = F.col(value), F.col(group)
    counts = (df.where(v.isNotNull() & g.isin(a, b))
                .groupBy(*by, v.alias("_v"))
                .agg(F.count_if(g == F.lit(a)).alias("a_v"), F.count_if(g == F.lit(b)).alias("b_v")))
    ranked = prefix_sums(counts, "_v", by, ["b_v"])
    tv = (F.col("a_v") + F.col("b_v")).cast("double")
    sums = ranked.groupBy(*by).agg(
        F.coalesce(F.sum("a_v"), F.lit(0)).cast("long").alias("n_a"),
        F.coalesce(F.sum("b_v"), F.lit(0)).cast("long").alias("n_b"),
        F.coalesce(F.sum(F.col("a_v") * (F.col("b_v_below") + F.col("b_v") / 2.0)), F.lit(0.0))
         .cast("double").alias("u"),
        F.coalesce(F.sum(tv * tv * tv - tv), F.lit(0.0)).alias("tie_term"))
    return mann_whitney_from_sums(sums)


def mann_whitney_from_sums(sums: DataFrame) -> DataFrame:
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    n = na + nb
    sigma2 = F.when(n >= 2, na * nb / 12.0 * (n + 1 - F.col("tie_term") / (n * (n - 1))))
    sigma = F.when(sigma2 > 0, F.sqrt(sigma2))
    z = (F.abs(F.col("u") - na * nb / 2.0) - 0.5) / sigma
    return (sums.withColumn("sigma", sigma).withColumn("z", z)
                .withColumn("p_value", F.when(F.col("z").isNotNull(),
                                              F.least(F.lit(1.0), erfc(F.col("z") / math.sqrt(2.0))))))


def kolmogorov_p(lam: Column) -> Column:
    """Kolmogorov tail P(K > lam) = 2 * sum_k (-1)^(k-1) exp(-2 k^2 lam^2), clamped to [0, 1].

    The alternating series converges slowly for small lam, so below 1.18 the
    equivalent Jacobi-theta form 1 - sqrt(2 pi) / lam * sum_k exp(-(2k-1)^2 pi^2 / (8 lam^2))
    is summed instead; either needs at most ten terms for double precision.
    """
    tail = F.lit(0.0)
    for k in range(1, 11):
        tail = tail + (1.0 if k % 2 else -1.0) * F.exp(-2.0 * k * k * lam * lam)
    tail = 2.0 * tail
    safe = F.when(lam > 0, lam).otherwise(F.lit(1.0))
    theta = F.lit(0.0)
    for k in range(1, 6):
        theta = theta + F.exp(-((2 * k - 1) ** 2) * math.pi ** 2 / (8.0 * safe * safe))
    head = 1.0 - math.sqrt(2 * math.pi) / safe * theta
    p = F.when(lam <= 0, F.lit(1.0)).when(lam < 1.18, head).otherwise(tail)
    return F.when(lam.isNotNull(), F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def ks_uniform(df: DataFrame, value: str, by: Sequence[str] = (), alpha: float = 0.05) -> DataFrame:
    """One-sample Kolmogorov-Smirnov test of ``value`` against U(0, 1).

    One row per ``by`` key: n, d, p_value (Stephens' approximation of the
    Kolmogorov distribution) and rejected = p_value < alpha.
    """
    by = list(by)
    v = F.col(value)
    # Counted once into the checkpoint folder: the ranks and the totals both read it.
    checkpoint_root(df.sparkSession)
    counts = (df.where(v.isNotNull()).groupBy(*by, v.cast("double").alias("_v"))
                .agg(F.count("*").alias("c")).checkpoint())
    ranked = prefix_sums(counts, "_v", by, ["c"], ranges=ranges_for(counts.count()))
    if by:
        totals = counts.groupBy(*by).agg(F.sum("c").alias("n"))
        with_n = ranked.join(totals, on=by, how="inner")
    else:
        n_total = counts.agg(F.sum("c")).first()[0] or 0
        with_n = ranked.withColumn("n", F.lit(n_total).cast("long"))
    n = F.col("n").cast("double")
    gap = F.greatest((F.col("c_below") + F.col("c")) / n - F.col("_v"), F.col("_v") - F.col("c_below") / n)
    stats = with_n.groupBy(*by).agg(F.max("n").alias("n"), F.max(gap).alias("d"))
    if not by:
        stats = stats.withColumn("n", F.coalesce(F.col("n"), F.lit(0).cast("long")))
    sqrt_n = F.sqrt(F.col("n").cast("double"))
    lam = F.when(F.col("n") > 0, (sqrt_n + 0.12 + 0.11 / sqrt_n) * F.col("d"))
    return (stats.withColumn("p_value", kolmogorov_p(lam))
                 .withColumn("rejected", F.col("p_value") < alpha))
