"""Supply against demand: mean and random imputation, capacity above expectation, area ranking.

All operators take column names as parameters so that the same code serves towns,
districts or any other area table. Global statistics are one-row aggregates
broadcast back to the rows (see :mod:`carestat.operators.stats`).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestat.operators.stats import with_global_stats


def impute_mean(df: DataFrame, column: str, out: str | None = None, truncate: bool = True) -> DataFrame:
    """Fill nulls of ``column`` with the mean of its non-null values.

    With ``truncate`` the mean is cut toward zero to a whole number (a count of places);
    otherwise the exact mean is used. The result goes to ``out`` (default: in place).
    """
    out = out or column
    mean = "__mean_" + column
    filled = with_global_stats(df, F.avg(column).alias(mean))
    fill = F.col(mean).cast("long") if truncate else F.col(mean)
    result = F.coalesce(F.col(column).cast("long" if truncate else "double"), fill)
    return filled.withColumn(out, result).drop(mean)


def capacity_above_expectation(
    df: DataFrame, demand: str, supply: str, prefix: str = ""
) -> DataFrame:
    """Add ``expected``, ``delta`` and ``cae`` columns for one demand/supply pair.

    k = sum(supply) / sum(demand) over all rows; expected = k * demand;
    delta = supply - expected; cae = 100 * delta / expected (null when expected is 0
    or undefined). The deltas sum to zero by construction.
    """
    k = "__k_" + prefix
    with_k = with_global_stats(
        df, F.try_divide(F.sum(F.col(supply).cast("double")), F.sum(F.col(demand).cast("double"))).alias(k)
    )
    expected = F.col(k) * F.col(demand).cast("double")
    delta = F.col(supply).cast("double") - F.col(prefix + "expected")
    return (
        with_k.withColumn(prefix + "expected", expected)
        .withColumn(prefix + "delta", delta)
        .withColumn(
            prefix + "cae",
            F.when(F.col(prefix + "expected") != 0, F.try_divide(F.lit(100.0) * F.col(prefix + "delta"), F.col(prefix + "expected"))),
        )
        .drop(k)
    )


def rank_areas(df: DataFrame, metric: str, key: str, n: int = 10, worst: bool = True, rank_col: str = "rank") -> DataFrame:
    """The ``n`` rows with the lowest (``worst``) or highest ``metric``, ties by ascending ``key``.

    Rows with a null metric are left out. Runs as a distributed top-k (each partition
    keeps at most ``n`` rows), so only ``n`` rows per partition ever move.
    """
    order = [F.col(metric).asc() if worst else F.col(metric).desc(), F.col(key).asc()]
    top = df.where(F.col(metric).isNotNull()).orderBy(*order).limit(n)
    # The window below sees at most n rows: it only numbers the final top-k.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _unit_from_hash(text: Column, start: int) -> Column:
    """A uniform number in (0, 1) from 32 bits of the md5 of ``text``."""
    bits = F.conv(F.substring(F.md5(text), start, 8), 16, 10).cast("double")
    return (bits + F.lit(0.5)) / F.lit(2.0**32)


def normal_draw(seed: int, group: str, key: Column, mean: Column, sd: Column) -> Column:
    """A normal draw N(mean, sd) that depends only on (seed, group, key).

    Box-Muller on two 32-bit uniforms taken from an md5 of the three values, so the
    draw is the same on every run, partitioning and retry, and any SQL engine with
    md5 can reproduce it.
    """
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(group), key.cast("string"))
    u1, u2 = _unit_from_hash(text, 1), _unit_from_hash(text, 9)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return mean + sd * z


def impute_gaussian(
    df: DataFrame,
    demand: str,
    supply: str,
    key: str,
    group: str = "",
    placeholders: tuple[int, ...] = (0, 5),
    floor: int = 5,
    seed: int = 0,
    out: str | None = None,
    flag: str | None = None,
) -> DataFrame:
    """Replace placeholder demand (``placeholders`` or null) by a draw shaped like supply.

    Over the placeholder rows with known supply, mu and the population sigma of
    supply are computed; each placeholder row gets ``max(floor, int(N(mu, sigma)))``
    and its flag set to 1. Other rows keep their demand and get flag 0.
    """
    out = out or demand
    flag = flag or f"is_imputed{'_' + group if group else ''}"
    is_placeholder = F.col(demand).isNull() | F.col(demand).isin(*placeholders)
    mu, sigma = "__mu_" + group, "__sigma_" + group
    stats_df = with_global_stats(
        df,
        F.avg(F.when(is_placeholder, F.col(supply).cast("double"))).alias(mu),
        F.stddev_pop(F.when(is_placeholder, F.col(supply).cast("double"))).alias(sigma),
    )
    draw = normal_draw(seed, group, F.col(key), F.col(mu), F.col(sigma))
    imputed = F.greatest(F.lit(floor).cast("long"), draw.cast("long"))
    return (
        stats_df.withColumn(flag, is_placeholder.cast("int"))
        .withColumn(out, F.when(is_placeholder, imputed).otherwise(F.col(demand).cast("long")))
        .drop(mu, sigma)
    )


def clean_supply_report(report: DataFrame, area: str, numeric: list[str], total_label: str = "Total") -> DataFrame:
    """Type a supply/demand report read as text.

    Rows whose area starts with ``total_label`` hold sums and are dropped, and the
    ``numeric`` columns lose ``$`` and thousands separators and become doubles,
    with unparsable text as null.
    """
    from carestat.functions.text import coerce_number

    rows = report.where(F.col(area).isNotNull() & ~F.trim(F.col(area)).startswith(total_label))
    return rows.select(*[coerce_number(F.col(c)).alias(c) if c in numeric else F.col(c) for c in report.columns])


def unmet_need_by_group(report: DataFrame, area: str, pairs: list[tuple[str, str, str]], seed: int = 0) -> DataFrame:
    """Capacity above expectation per age group of a cleaned report.

    ``pairs`` lists ``(group, demand column, supply column)``. Supply is mean-filled,
    placeholder demand imputed with the group's flag, and each group gets its own
    ``<group>_expected``, ``<group>_delta`` and ``<group>_cae``.
    """
    out = report
    for group, demand, supply in pairs:
        out = impute_mean(out, supply)
        out = impute_gaussian(out, demand, supply, key=area, group=group, seed=seed)
        out = capacity_above_expectation(out, demand, supply, prefix=f"{group}_")
    return out
