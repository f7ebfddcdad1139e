"""Estimate the probability that two fellow ids are the same person from their field agreement.

Uses the unsupervised model of Fellegi and Sunter ("A Theory for Record Linkage", 1969). A record
pair has one of three agreement levels for each of first name, last name and location: different
or missing, partial match, or exact match. This gives 27 *agreement patterns*. All functions work
on arrays with one value per pattern, regardless of the number of fellows.
"""

import numpy as np

AGREEMENT_SHAPE = (3, 3, 3)
ALL_PATTERNS = list(np.ndindex(AGREEMENT_SHAPE))
MIN_AGREEMENT = (0, 0, 0)
FULL_AGREEMENT = (2, 2, 2)

# The full population only needs pair counts for single-field agreement and full agreement.
POPULATION_PATTERNS = [pattern for pattern in ALL_PATTERNS if pattern.count(0) >= 2] + [
    FULL_AGREEMENT
]

AgreementPattern = tuple[int, int, int]

_AXES = range(len(AGREEMENT_SHAPE))
_EM_ITERATIONS = 100


def _cumulative_to_exact_counts(at_least: np.ndarray) -> np.ndarray:
    """Convert counts of pairs at or above each level to counts at exactly that level."""
    for axis in range(at_least.ndim):
        at_least = -np.diff(at_least, axis=axis, append=0)
    return at_least


def _smoothed_proportions(pairs: np.ndarray) -> np.ndarray:
    """Convert counts to proportions, adding a pseudocount of 0.5 to avoid zero probabilities."""
    return (pairs + 0.5) / (pairs + 0.5).sum()


def _independent_joint_distribution(marginal_counts: list[np.ndarray]) -> np.ndarray:
    return np.einsum("i,j,k", *map(_smoothed_proportions, marginal_counts))


def _fit_match_mixture(
    pairs: np.ndarray,
    first_name_counts: np.ndarray,
    fixed_m_probs: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pattern's match probability and its m-probability, P(pattern | match).

    Expectation maximisation splits pairs that share a contact into matches and non-matches.
    Non-matches may be relatives, so only their first names are assumed to agree purely by chance,
    following ``first_name_counts``. The m-probabilities are fitted unless ``fixed_m_probs`` is set.
    """
    match_probs = np.zeros(AGREEMENT_SHAPE)
    match_probs[1:] = 1
    for _ in range(_EM_ITERATIONS):
        matches, non_matches = pairs * match_probs, pairs * (1 - match_probs)
        fitted_m_probs = _independent_joint_distribution(
            [np.moveaxis(matches, axis, 0).sum((1, 2)) for axis in _AXES]
        )
        m_probs = fitted_m_probs if fixed_m_probs is None else fixed_m_probs
        u_probs = np.multiply.outer(
            _smoothed_proportions(first_name_counts),
            _smoothed_proportions(non_matches.sum(axis=0)),
        )
        expected_matches = matches.sum() * m_probs
        match_probs = expected_matches / (
            expected_matches + (non_matches.sum() + 1) * u_probs
        )
    return match_probs, m_probs


def match_probabilities(
    population_counts: np.ndarray, tier_counts: list[np.ndarray]
) -> list[np.ndarray]:
    """Return per-pattern match probabilities for each contact tier, then for no shared contact.

    Both arguments count the pairs that meet or exceed each pattern: ``population_counts`` over all
    ids, and ``tier_counts`` over ids that share a contact of each tier, rarest first. A pair that
    shares two contacts is counted twice, which makes the estimate conservative.
    """
    marginal_counts = [
        _cumulative_to_exact_counts(np.moveaxis(population_counts, axis, 0)[:, 0, 0])
        for axis in _AXES
    ]

    # Fit the m-probabilities on the rarest contact tier, which has few non-matches.
    rarest_tier, *other_tiers = map(_cumulative_to_exact_counts, tier_counts)
    rarest_tier_probs, m_probs = _fit_match_mixture(rarest_tier, marginal_counts[0])
    tier_probs = [
        rarest_tier_probs,
        *(
            _fit_match_mixture(pairs, marginal_counts[0], m_probs)[0]
            for pairs in other_tiers
        ),
    ]

    # Estimate the matches that share no rare contact from the full-agreement pairs that neither a
    # rare contact nor chance agreement explains.
    expected_non_matches = (
        population_counts[MIN_AGREEMENT] + 1
    ) * _independent_joint_distribution(marginal_counts)
    excess_pairs = max(
        (population_counts - tier_counts[0] - expected_non_matches)[FULL_AGREEMENT], 0
    )
    expected_matches = excess_pairs * m_probs / m_probs[FULL_AGREEMENT]
    return [*tier_probs, expected_matches / (expected_matches + expected_non_matches)]


def minimal_accepted_patterns(
    match_probs: np.ndarray, threshold: float
) -> list[AgreementPattern]:
    """Return the minimal patterns that, along with every stronger pattern, meet ``threshold``."""
    accepted = [
        p
        for p in ALL_PATTERNS
        if (match_probs[p[0] :, p[1] :, p[2] :] >= threshold).all()
    ]
    return [
        p
        for p in accepted
        if not any(q != p and np.less_equal(q, p).all() for q in accepted)
    ]
