"""Tail probability functions that Spark does not provide.

They preserve relative precision in the extreme tails, as large cohorts can produce very small p-values.
"""

import functools
import itertools
import math
from collections import Counter

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

Z_95 = 1.96
"""The conventional critical z-value for a 95% confidence interval."""

_EXPANSION_TERMS = 60


def two_sided_normal_tail(z: str) -> str:
    """Build SQL for P(|Z| >= |z|), using a power series near zero and Laplace's continued fraction in the tails."""
    abs_z = f"abs(double({z}))"
    twice_density = f"sqrt(2 / pi()) * exp(-{abs_z} * {abs_z} / 2)"
    term_indices = f"sequence({_EXPANSION_TERMS}, 1, -1)"
    series = f"aggregate({term_indices}, 1D, (_rest, _k) -> 1 + _rest * {abs_z} * {abs_z} / (2 * _k + 1))"
    continued_fraction = (
        f"aggregate({term_indices}, {abs_z}, (_rest, _k) -> {abs_z} + _k / _rest)"
    )
    return f"IF({abs_z} < 2.5, 1 - {twice_density} * {abs_z} * {series}, {twice_density} / {continued_fraction})"


def chi_square_tail(statistic: str, dof: str) -> str:
    """Build SQL for the chi-square upper tail probability with integer degrees of freedom ``dof``.

    The result is a finite sum of Poisson-like terms, plus the normal tail when ``dof`` is odd. Terms are
    computed in log space, since the first can underflow while later ones still contribute.
    """
    half_stat = f"(double({statistic}) / 2)"
    is_odd = f"({dof}) % 2 = 1"
    first_log_term = f"IF({is_odd}, ln(4 * {half_stat} / pi()) / 2, 0) - {half_stat}"
    series_sum = f"""
        aggregate(
            array_repeat(0, int(({dof}) div 2)),
            named_struct('total', 0D, 'log_term', {first_log_term}, 'shape', IF({is_odd}, 1.5D, 1D)),
            (_sum, _unused) -> named_struct(
                'total', _sum.total + exp(_sum.log_term),
                'log_term', _sum.log_term + ln({half_stat} / _sum.shape),
                'shape', _sum.shape + 1),
            _sum -> _sum.total)"""
    odd_dof_term = f"IF({is_odd}, {two_sided_normal_tail(f'sqrt({statistic})')}, 0)"
    return f"CASE WHEN {half_stat} <= 0 THEN 1D WHEN {half_stat} > 0 THEN least(1D, {series_sum} + {odd_dof_term}) END"


class _ExactUDistribution:
    """The null distribution of the Mann-Whitney U statistic for a small arm of fixed size ``m``.

    When the other arm has size ``n``, the number of arrangements with U <= k is the coefficient of q^k in
    prod(1 - q^(n+i)) / ((1 - q) prod(1 - q^i)), for i from 1 to m. The series for the denominator does not
    depend on ``n``, and its coefficients are polynomial on each residue class modulo lcm(1..m). A small
    lookup table therefore gives each p-value in constant time, regardless of ``n``.
    """

    def __init__(self, m: int):
        self.m = m
        part_sizes = range(1, m + 1)
        self.period = math.lcm(*part_sizes)
        self.series = [1] * (self.period * (m + 1))
        for part_size in part_sizes:
            for k in range(part_size, len(self.series)):
                self.series[k] += self.series[k - part_size]
        self.numerator = Counter(
            (size, sum(subset))
            for size in range(m + 1)
            for subset in itertools.combinations(part_sizes, size)
        )

    def _coefficient(self, k: int) -> int:
        if k < len(self.series):
            return self.series[k] if k >= 0 else 0
        n_periods, residue = divmod(k, self.period)
        differences, total = self.series[residue :: self.period], 0
        for order in range(self.m + 1):
            total += math.comb(n_periods, order) * differences[0]
            differences = [
                curr - prev for prev, curr in itertools.pairwise(differences)
            ]
        return total

    def two_sided_p(self, n: int, smaller_u: int) -> float:
        n_arrangements = sum(
            (-1) ** size
            * n_subsets
            * self._coefficient(smaller_u - size * n - exponent)
            for (size, exponent), n_subsets in self.numerator.items()
        )
        return min(1.0, 2 * n_arrangements / math.comb(self.m + n, self.m))


def _exact_p_values(
    small_arm: pd.Series, large_arm: pd.Series, smaller_u: pd.Series
) -> pd.Series:
    get_distribution = functools.cache(_ExactUDistribution)

    @functools.cache
    def compute_p_value(m: int, n: int, u: int) -> float:
        return get_distribution(m).two_sided_p(n, u)

    test_inputs = zip(small_arm, large_arm, smaller_u)
    return pd.Series(
        [
            None if pd.isna(u) else compute_p_value(int(m), int(n), int(u))
            for m, n, u in test_inputs
        ],
        dtype="float64",
    )


def exact_u_p_value(small_arm: Column, large_arm: Column, smaller_u: Column) -> Column:
    """Compute the exact two-sided Mann-Whitney p-value, assuming no ties; null where ``smaller_u`` is null."""
    return pandas_udf(_exact_p_values, DoubleType())(small_arm, large_arm, smaller_u)
