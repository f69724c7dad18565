"""Batched estimation of per-document mixture proportions using expectation-maximisation (EM).

``costs[language, span]`` is the negative log-likelihood of a text span in a language, relative to
the span's most likely language and quantized to one byte. ``span_counts`` holds the number of
consecutive spans (at least one) in each document. Likelihoods are computed in bounded batches.
"""

import numpy as np

from tillmart.llm import ragged

_TOLERANCE = 1e-4
_COST_UNITS_PER_NAT = 8
# Cap the cost so that no language is ruled out for a span, which may just be a proper name.
_MAX_COST = 30 * _COST_UNITS_PER_NAT
_MAX_CELLS_PER_BATCH = 2**18
LIKELIHOODS = np.exp(-np.arange(_MAX_COST + 1) / _COST_UNITS_PER_NAT)


def quantize_log_likelihoods(log_likelihoods: np.ndarray) -> np.ndarray:
    """Convert ``log_likelihoods[language, span]`` to costs. Only a span's maxima map to 0."""
    costs = np.ceil(
        (log_likelihoods.max(axis=0) - log_likelihoods) * _COST_UNITS_PER_NAT
    )
    return np.minimum(costs, _MAX_COST).astype(np.uint8)


def select_mixtures(
    costs: np.ndarray, span_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return ``proportions[language, document]`` for the set with the best penalised likelihood.

    Languages are added in descending order of their proportion in the all-language mixture. Each
    one after the first must raise the log-likelihood by ``penalty + log(span count) / 2``.
    """
    all_languages = np.ones((len(costs), len(span_counts)), bool)
    full_proportions, upper_bound = fit_mixtures(costs, span_counts, all_languages)
    ranks = np.argsort(np.argsort(-full_proportions, axis=0, kind="stable"), axis=0)

    language_penalty = penalty + np.log(span_counts) / 2
    proportions = np.zeros_like(full_proportions)
    best_scores = np.full(len(span_counts), -np.inf)
    for n_extra in range(len(costs)):
        # The all-language fit is an upper bound for every subset, which prunes larger sets early.
        can_improve = upper_bound - n_extra * language_penalty > best_scores
        if not can_improve.any():
            break
        fitted, scores = fit_mixtures(
            *_select_documents(can_improve, costs, span_counts),
            ranks[:, can_improve] <= n_extra
        )
        scores -= n_extra * language_penalty[can_improve]
        is_better = scores > best_scores[can_improve]
        improved = np.flatnonzero(can_improve)[is_better]
        proportions[:, improved], best_scores[improved] = (
            fitted[:, is_better],
            scores[is_better],
        )
    return proportions


def fit_mixtures(
    costs: np.ndarray, span_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each document's ``allowed`` languages and return the proportions and log-likelihoods.

    Each document stops iterating once it converges, independently of the rest of its batch.
    """
    proportions = allowed / allowed.sum(axis=0)
    log_likelihoods = np.zeros(len(span_counts))
    active = np.arange(len(span_counts))
    while len(active):
        updated, log_likelihoods[active] = _em_step(
            costs, span_counts, proportions[:, active]
        )
        unconverged = np.abs(updated - proportions[:, active]).max(axis=0) > _TOLERANCE
        proportions[:, active] = updated
        active, (costs, span_counts) = active[unconverged], _select_documents(
            unconverged, costs, span_counts
        )
    return proportions, log_likelihoods


def _em_step(
    costs: np.ndarray, span_counts: np.ndarray, proportions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one EM step and return the updated proportions and the pre-update log-likelihoods."""
    expected_counts = np.zeros_like(proportions)
    log_likelihoods = np.zeros(len(span_counts))
    offsets = ragged.lengths_to_offsets(span_counts)
    batch_size = _MAX_CELLS_PER_BATCH // len(costs) + 1
    for start in range(0, offsets[-1], batch_size):
        bounds = np.clip(offsets - start, 0, batch_size)
        lengths = np.diff(bounds)
        batch_docs = np.flatnonzero(lengths)
        joint = LIKELIHOODS.take(costs[:, start : start + batch_size])
        joint *= np.repeat(proportions[:, batch_docs], lengths[batch_docs], axis=1)
        marginal = joint.sum(axis=0)
        expected_counts[:, batch_docs] += np.add.reduceat(
            joint / marginal, bounds[batch_docs], axis=1
        )
        log_likelihoods[batch_docs] += np.add.reduceat(
            np.log(marginal), bounds[batch_docs]
        )
    return expected_counts / span_counts, log_likelihoods


def _select_documents(
    mask: np.ndarray, costs: np.ndarray, span_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    if mask.all():
        return costs, span_counts
    return costs.compress(np.repeat(mask, span_counts), axis=1), span_counts[mask]
