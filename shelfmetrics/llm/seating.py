"""Gibbs sampling of the number of tables per dish in a Chinese restaurant process.

Marginalised over all seating arrangements, ``c`` customers occupy ``t`` tables with probability proportional to
the generalised Stirling number S(c, t) times the weights of opening ``t`` tables (Teh, "A Bayesian
interpretation of interpolated Kneser-Ney"). All customers of a dish can therefore be resampled in one draw.

For small counts, S comes from a lookup table. For large counts it is, up to known factors, the coefficient of
z ** c in w(z) ** t with w(z) = 1 - (1 - z) ** d. Cauchy's integral formula gives that coefficient for all likely t
at once, along a contour through the saddle point on which the integrand decays quickly. Both methods evaluate
the same distribution.
"""

from collections.abc import Callable, Iterator
from operator import itemgetter

import numpy as np

from shelfmetrics.llm.arrays import run_offsets

MAX_TABULATED_CUSTOMERS = 512

# Direction of the contour from the saddle point in the -log z plane, and Gauss-Legendre nodes on [0, 1].
_CONTOUR_DIRECTION = np.exp(1j * np.radians(105))
_QUADRATURE_NODES, _NODE_WEIGHTS = np.polynomial.legendre.leggauss(64)
_QUADRATURE_NODES = (_QUADRATURE_NODES + 1) / 2

_TAIL_TOLERANCE = 1e-9

# Lookup tables keyed by discount. Unlike a cached function, a dict can be shipped to executors that lack the package.
_stirling_cache: dict[float, np.ndarray] = {}


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Return log S(c, t) for all c and t up to ``max_customers``."""
    table = np.full((max_customers + 1, max_customers + 1), -np.inf)
    table[1, 1] = 0
    for c in range(1, max_customers):
        prev_row = table[c, 1 : c + 1]
        table[c + 1, 1 : c + 1] = prev_row + np.log(c - discount * np.arange(1, c + 1))
        table[c + 1, 2 : c + 2] = np.logaddexp(table[c + 1, 2 : c + 2], prev_row)
    return table


def _generating_function_terms(
    tilt: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return 1 - z and w(z) at z = exp(-tilt)."""
    one_minus_z = -np.expm1(-tilt)
    return one_minus_z, -np.expm1(discount * np.log(one_minus_z))


def _expected_customers(
    tilt: np.ndarray, extra_tables: np.ndarray, discount: float
) -> np.ndarray:
    """Return the expected customer count given ``extra_tables`` tables beyond the first, weighting each customer by z.

    The first table is deliberately overweighted to keep the saddle point away from the branch point at z = 1.
    """
    one_minus_z, w = _generating_function_terms(tilt, discount)
    return (
        np.exp(-tilt)
        * (extra_tables * discount * one_minus_z**discount / w + 2)
        / one_minus_z
    )


def _find_saddle_point(
    customers: np.ndarray,
    extra_tables_fn: Callable[[np.ndarray], np.ndarray],
    discount: float,
) -> np.ndarray:
    low = np.full(len(customers), -45.0)
    high = np.full(len(customers), 3.5)
    for _ in range(32):
        middle = (low + high) / 2
        too_many = (
            _expected_customers(
                np.exp(middle), extra_tables_fn(np.exp(middle)), discount
            )
            > customers
        )
        low = np.where(too_many, middle, low)
        high = np.where(too_many, high, middle)
    return np.exp(high)


def _log_band_integrals(
    customers: np.ndarray, centres: np.ndarray, discount: float
) -> Iterator[tuple[int, np.ndarray]]:
    """For each dish, yield the lowest extra-table count in its band and the log integral for each count in the band."""
    saddle = _find_saddle_point(customers, lambda _: centres, discount)
    std = np.sqrt(
        (
            _expected_customers(saddle, centres, discount)
            - _expected_customers(1.01 * saddle, centres, discount)
        )
        * 100
        / saddle
    )
    # One contour covers all table counts whose expected customer count is within a few standard deviations of the actual one.
    limits = (
        3 * std * (centres + 9) / customers,
        7 * np.sqrt(centres) + 14,
        (customers - centres) / 2,
    )
    half_width = 1 + np.minimum.reduce(limits)
    lower_bounds, upper_bounds = (
        np.clip(centres + sign * half_width, 0, customers - 1).astype(np.int64)
        for sign in (-1, 1)
    )
    # Truncate the contour after the integrand's Gaussian or exponential decay, or after half a turn around z = 0.
    length = 9 / std + 80 / np.minimum(std**2 * saddle, customers - upper_bounds)
    ray = np.minimum(length, np.pi / _CONTOUR_DIRECTION.imag) * _CONTOUR_DIRECTION
    saddle_w = _generating_function_terms(saddle, discount)[1]
    steps = np.outer(ray, _QUADRATURE_NODES**2)
    one_minus_z, w = _generating_function_terms(saddle[:, None] + steps, discount)
    ratios = w / saddle_w[:, None]
    exponents = (
        (customers[:, None] - 1) * steps
        + lower_bounds[:, None] * np.log(ratios)
        + (discount - 1) * np.log(one_minus_z)
    )
    integrands = np.exp(exponents) * np.outer(ray, _QUADRATURE_NODES * _NODE_WEIGHTS)
    log_scales = (customers - 1) * saddle
    for dish, (first, last) in enumerate(
        zip(lower_bounds.tolist(), upper_bounds.tolist(), strict=True)
    ):
        integrals = np.einsum(
            "n,nt",
            integrands[dish],
            np.vander(ratios[dish], last - first + 1, increasing=True),
        )
        yield first, np.log(np.abs(integrals.imag)) + log_scales[dish] + np.arange(
            first, last + 1
        ) * np.log(saddle_w[dish])


def table_count_probabilities(
    customers: np.ndarray,
    base_weight: np.ndarray,
    weight_increment: np.ndarray,
    discount: float,
) -> list[tuple[int, np.ndarray]]:
    """For each dish, return a minimum table count and the probabilities of consecutive counts starting from it.

    Starts with a band around the most likely count and adds bands until both tails are negligible.
    """

    def estimate_extra_tables(tilt: np.ndarray) -> np.ndarray:
        w = _generating_function_terms(tilt, discount)[1]
        return (
            (base_weight + weight_increment)
            * w
            / np.maximum(discount - weight_increment * w, 1e-100)
        )

    merged_bands, distributions = {}, {}
    pending = list(
        enumerate(
            np.minimum(
                estimate_extra_tables(
                    _find_saddle_point(customers, estimate_extra_tables, discount)
                ),
                customers - 1,
            )
        )
    )
    while pending:
        (dishes, centres), pending = map(list, zip(*pending, strict=True)), []
        for dish, band in zip(
            dishes,
            _log_band_integrals(customers[dishes], np.array(centres), discount),
            strict=True,
        ):
            (first, lower), (upper_start, upper) = sorted(
                [merged_bands.get(dish, band), band], key=itemgetter(0)
            )
            merged_bands[dish] = first, np.concatenate(
                [lower, upper[first + len(lower) - upper_start :]]
            )
            weights = merged_bands[dish][1].copy()
            last = first + len(merged_bands[dish][1]) - 1
            weights[1:] += np.log(
                (
                    base_weight[dish] / np.arange(first + 1, last + 1)
                    + weight_increment[dish]
                )
                / discount
            ).cumsum()
            weights = np.exp(weights - weights.max())
            distributions[dish] = first + 1, weights / weights.sum()
            if first > 0 and weights[0] > _TAIL_TOLERANCE:
                pending.append((dish, first))
            elif last < customers[dish] - 1 and weights[-1] > _TAIL_TOLERANCE:
                pending.append((dish, last))
    return list(distributions.values())


def sample_table_counts(
    customers: np.ndarray,
    base_weight: np.ndarray,
    weight_increment: np.ndarray,
    discount: float,
    random_bits: np.ndarray,
) -> np.ndarray:
    """Sample each dish's table count, where table j opens with weight ``base_weight + j * weight_increment``.

    ``random_bits`` holds one random 64-bit integer per dish; the same value always gives the same sample.
    """
    tables = np.minimum(customers, 1)
    if (stirling := _stirling_cache.get(discount)) is None:
        stirling = _stirling_cache[discount] = log_stirling(
            MAX_TABULATED_CUSTOMERS, discount
        )
    small_dishes = np.flatnonzero(
        (customers > 1) & (customers <= MAX_TABULATED_CUSTOMERS)
    )
    small_dishes = small_dishes[
        np.argsort(customers[small_dishes].astype(np.int16), kind="stable")
    ]
    # Batch dishes of similar size; S is zero wherever the table count exceeds a dish's customer count.
    for dishes in np.split(
        small_dishes, run_offsets(np.ceil(4 * np.log2(customers[small_dishes])))
    )[1:-1]:
        max_customers = customers[dishes[-1]]
        log_weights = np.log(
            base_weight[dishes]
            + np.outer(np.arange(max_customers), weight_increment[dishes])
        ).cumsum(axis=0)
        log_weights += stirling[:, 1 : max_customers + 1].T[:, customers[dishes]]
        cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        tables[dishes] = 1 + (
            cumulative < cumulative[-1] * (random_bits[dishes] / 2.0**64)
        ).sum(axis=0)
    large_dishes = np.flatnonzero(customers > MAX_TABULATED_CUSTOMERS)
    distributions = table_count_probabilities(
        customers[large_dishes],
        base_weight[large_dishes],
        weight_increment[large_dishes],
        discount,
    )
    for dish, (min_tables, probabilities) in zip(
        large_dishes, distributions, strict=True
    ):
        tables[dish] = min_tables + np.searchsorted(
            probabilities.cumsum()[:-1], random_bits[dish] / 2.0**64
        )
    return tables
