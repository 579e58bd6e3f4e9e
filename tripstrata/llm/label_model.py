"""Estimate labelling rule accuracies without ground truth (Dawid and Skene, Applied Statistics 1979)."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

MAX_RULES = 11

# Priors for sparse data: rules are assumed to vote BAD on few good documents and on half of the
# bad ones. Each prior has a pseudo-count of two votes.
_PRIOR_ACCURACY = {GOOD: 0.98, BAD: 0.5}
_PRIOR_VOTES = 2.0
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6

Votes = tuple[int, ...]


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene parameters: the class prior and each rule's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = F.lit(self._prior_odds())
        for rule_index, weight in enumerate(self._weights()):
            vote = votes[rule_index]
            log_odds += (
                F.when(vote == GOOD, weight[GOOD])
                .when(vote == BAD, weight[BAD])
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))

    def posteriors(self, patterns: Sequence[Votes]) -> list[float]:
        """Return the posterior probability that a document is good for each vote pattern."""
        prior = self._prior_odds()
        weights = self._weights()
        log_odds = [prior + sum(map(dict.get, weights, votes)) for votes in patterns]
        return [1 / (1 + math.exp(-value)) for value in log_odds]

    def _prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _weights(self) -> list[dict[int, float]]:
        """Return each rule's log-odds weights, clamped so that a vote never favours the opposite label."""
        return [
            {
                GOOD: max(math.log(good_accuracy / (1 - bad_accuracy)), 0.0),
                ABSTAIN: 0.0,
                BAD: min(math.log((1 - good_accuracy) / bad_accuracy), 0.0),
            }
            for good_accuracy, bad_accuracy in zip(
                self.accuracy_on_good, self.accuracy_on_bad, strict=True
            )
        ]


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Fit a label model to the ``votes`` of all rows.

    Documents with the same vote pattern are interchangeable, so a single aggregation collects at most
    3 ** ``MAX_RULES`` counts to the driver, regardless of corpus size.
    """
    if not 1 <= n_rules <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    counts = {
        tuple(votes): count
        for votes, count in votes_df.groupBy("votes").count().collect()
    }
    return expectation_maximisation(counts, n_rules)


def expectation_maximisation(counts: Mapping[Votes, int], n_rules: int) -> LabelModel:
    """Alternately estimate pattern posteriors and rule accuracies until convergence or ``_MAX_ITERATIONS``."""
    patterns = sorted(counts)
    # Initialise patterns with two or more BAD votes as likely bad.
    posteriors = [(0.99, 0.7, 0.01)[min(votes.count(BAD), 2)] for votes in patterns]
    for _ in range(_MAX_ITERATIONS):
        good_counts = {
            votes: counts[votes] * posterior
            for votes, posterior in zip(patterns, posteriors, strict=True)
        }
        bad_counts = {votes: counts[votes] - good_counts[votes] for votes in patterns}
        model = LabelModel(
            good_share=(sum(good_counts.values()) + 1) / (sum(counts.values()) + 2),
            accuracy_on_good=[
                _estimate_accuracy(good_counts, rule_index, GOOD)
                for rule_index in range(n_rules)
            ],
            accuracy_on_bad=[
                _estimate_accuracy(bad_counts, rule_index, BAD)
                for rule_index in range(n_rules)
            ],
        )
        posteriors, previous = model.posteriors(patterns), posteriors
        if all(
            abs(new - old) < _TOLERANCE
            for new, old in zip(posteriors, previous, strict=True)
        ):
            break
    return model


def _estimate_accuracy(
    expected_counts: Mapping[Votes, float], rule_index: int, label: int
) -> float:
    total_votes = sum(
        count
        for votes, count in expected_counts.items()
        if votes[rule_index] != ABSTAIN
    )
    correct_votes = sum(
        count for votes, count in expected_counts.items() if votes[rule_index] == label
    )
    return (correct_votes + _PRIOR_VOTES * _PRIOR_ACCURACY[label]) / (
        total_votes + _PRIOR_VOTES
    )
