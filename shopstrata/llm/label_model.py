"""A label model that estimates rule accuracies from vote agreement alone (Dawid and Skene, 1979).

Each document has a latent class, good or bad. Each rule has a separate accuracy per class, measured
when it does not abstain. Both are needed because most rules detect only one kind of low-quality
text: a GOOD vote is weak evidence, while a BAD vote is strong evidence.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

GOOD, ABSTAIN, BAD = 1, 0, -1

# Fitting collects one count per vote pattern to the driver: at most 3 ** MAX_RULES, regardless of corpus size.
MAX_RULES = 12

# Priors, and their strength as a pseudo-count of documents. They align the good class with GOOD votes
# and prevent probabilities of 0 or 1 on a tiny corpus.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ON_GOOD = 0.97
PRIOR_ON_BAD = 0.45
PRIOR_DOCUMENTS = 20

_MAX_ITERATIONS, _TOLERANCE = 200, 1e-7


@dataclass(frozen=True)
class LabelModel:
    """Label model parameters: the fraction of good documents and each rule's per-class accuracy."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-likelihood ratio (good vs. bad) per vote, or 0 if the rule is no better than chance."""
        return [
            {
                GOOD: max(0.0, math.log(tpr / (1 - tnr))),
                ABSTAIN: 0.0,
                BAD: min(0.0, math.log((1 - tpr) / tnr)),
            }
            for tpr, tnr in zip(self.on_good, self.on_bad)
        ]

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def probability(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability that a document is good, given its votes."""
        log_odds = lit(self.prior_log_odds)
        for vote, log_ratios in zip(votes, self.evidence()):
            log_odds += (
                when(vote == GOOD, log_ratios[GOOD])
                .when(vote == BAD, log_ratios[BAD])
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))


def fit_label_model(votes: DataFrame) -> LabelModel:
    """Fit the model by expectation-maximisation (EM) on all rows of `votes`, which has one column per rule.

    Documents with the same votes have the same posterior, so a single aggregation is reused across iterations.
    """
    n_rules = len(votes.columns)
    if n_rules > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules can vote, not {n_rules}")
    pattern_counts = dict(
        sorted(
            (tuple(row[:-1]), row[-1])
            for row in votes.groupBy(*votes.columns).count().collect()
        )
    )

    model = LabelModel(
        PRIOR_GOOD_SHARE, (PRIOR_ON_GOOD,) * n_rules, (PRIOR_ON_BAD,) * n_rules
    )
    for _ in range(_MAX_ITERATIONS):
        prev_model = model
        model = _em_step(model, pattern_counts)
        param_pairs = zip(_flatten_parameters(prev_model), _flatten_parameters(model))
        if max(abs(old - new) for old, new in param_pairs) < _TOLERANCE:
            break
    return model


def _flatten_parameters(model: LabelModel) -> tuple[float, ...]:
    return model.good_share, *model.on_good, *model.on_bad


def _em_step(
    model: LabelModel, pattern_counts: Mapping[tuple[int, ...], int]
) -> LabelModel:
    """Run one EM iteration: compute expected class counts per vote pattern, then re-estimate the parameters."""
    evidence = model.evidence()
    good_counts = [dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0) for _ in evidence]
    bad_counts = [dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0) for _ in evidence]
    total_good = 0.0
    for pattern, count in pattern_counts.items():
        log_odds = model.prior_log_odds + sum(
            log_ratios[vote] for log_ratios, vote in zip(evidence, pattern)
        )
        expected_good = count / (1 + math.exp(-log_odds))
        total_good += expected_good
        for rule_idx, vote in enumerate(pattern):
            good_counts[rule_idx][vote] += expected_good
            bad_counts[rule_idx][vote] += count - expected_good
    return LabelModel(
        _smoothed_rate(
            total_good, sum(pattern_counts.values()) - total_good, PRIOR_GOOD_SHARE
        ),
        tuple(
            _smoothed_rate(counts[GOOD], counts[BAD], PRIOR_ON_GOOD)
            for counts in good_counts
        ),
        tuple(
            _smoothed_rate(counts[BAD], counts[GOOD], PRIOR_ON_BAD)
            for counts in bad_counts
        ),
    )


def _smoothed_rate(successes: float, failures: float, prior: float) -> float:
    return (successes + PRIOR_DOCUMENTS * prior) / (
        successes + failures + PRIOR_DOCUMENTS
    )
