"""Exact Kolmogorov-Smirnov (KS) p-values, computed from the test statistic and sample sizes."""

import math

import numpy as np


def two_sample_p_value(statistic: float, n: int, m: int) -> float:
    """Return the exact two-sample KS p-value for samples of sizes ``n`` and ``m``.

    Under the null hypothesis, traversing the sorted pooled sample is sampling without replacement.
    This tracks the distribution of the number of draws from the first sample and accumulates the
    probability mass that leaves the band around its mean (Hodges, 1958). Summing the tail directly,
    rather than taking the complement, preserves precision for small p-values.
    """
    pooled_size = n + m
    threshold = round(statistic * n * m)
    if threshold == 0:
        return 1.0
    remaining = np.arange(n, -1, -1, dtype=float)
    mass = np.zeros(n + 2)
    mass[0], low, high, tail_mass = 1.0, 0, 1, 0.0
    for draws in range(1, pooled_size + 1):
        transition_mass = (
            mass[low:high] * remaining[low:high] / (pooled_size - draws + 1)
        )
        mass[low:high] -= transition_mass
        mass[low + 1 : high + 1] += transition_mass
        # The mean grows by less than 1 per draw, so each bound advances by at most one index.
        if high * pooled_size - draws * n >= threshold or high > n:
            tail_mass += mass[high]
            mass[high] = 0.0
        else:
            high += 1
        if draws * n - low * pooled_size >= threshold:
            tail_mass += mass[low]
            low += 1
        if low == high:
            return 1.0
    return min(float(tail_mass), 1.0)


def one_sample_p_value(statistic: float, n: int) -> float:
    """Return the exact one-sample KS p-value for a sample of size ``n``.

    Uses Durbin's matrix formula (Marsaglia, Tsang and Wang, 2003). Dividing the matrix by e turns
    its entries into Poisson probabilities, so its powers do not overflow or underflow for any ``n``.
    """
    if statistic <= 0.5 / n:
        return 1.0
    if statistic >= 1:
        return 0.0
    centre = math.ceil(n * statistic) - 1
    matrix_size = 2 * centre + 1
    offset = centre + 1 - n * statistic
    inverse_factorial = np.cumprod([1.0, *(1 / np.arange(1, matrix_size + 1))])
    jump_sizes = np.subtract.outer(np.arange(matrix_size), np.arange(matrix_size)) + 1
    matrix = (jump_sizes >= 0).astype(float)
    matrix[:, 0] -= offset ** jump_sizes[:, 0]
    matrix[-1, :] -= offset ** jump_sizes[-1, :]
    matrix[-1, 0] += max(2 * offset - 1, 0) ** matrix_size
    matrix *= inverse_factorial[jump_sizes.clip(min=0)]
    scale = math.exp(math.fsum(1 + math.log(k / n) for k in range(1, n + 1)))
    cdf = np.linalg.matrix_power(matrix / math.e, n)[centre, centre] * scale
    return min(max(1.0 - float(cdf), 0.0), 1.0)
