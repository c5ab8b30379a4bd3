"""Quality filtering by weak supervision (Ratner et al., 2016).

Requiring every rule to pass drops a good document whenever one rule is wrong. Instead, each rule votes
good or bad, or abstains. Expectation-maximisation estimates rule accuracies from their agreement,
without labels, and each document is scored by the posterior probability that it is good given all votes.

The model is fitted on every document. It needs only the count of each vote pattern, and the number
of rules bounds the number of possible patterns.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainhouse.llm.documents import text
from grainhouse.llm.statistics import document_statistics, share, text_statistics
from grainhouse.sources.scratch import materialise

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Twelve rules produce at most 531,441 vote patterns.
MAX_RULES = 12

# Prior accuracy of each rule, and the prior's weight as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10
# Clip accuracies so that no rule is treated as worse than chance or can override all the others.
_ACCURACY_RANGE = (0.5, 0.99)
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class Rule:
    """A labelling function on the ratio of two document statistics. It abstains between its thresholds."""

    name: str
    count: str
    of: str
    bad_below: float = -math.inf
    bad_above: float = math.inf
    good_from: float = math.inf

    def vote(self, statistics: Column) -> Column:
        """Return the rule's vote: ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        ratio = share(statistics, self.count, self.of)
        is_bad = (ratio < self.bad_below) | (ratio > self.bad_above)
        return (
            F.when(is_bad, BAD).when(ratio >= self.good_from, GOOD).otherwise(ABSTAIN)
        )


# Only rules that detect prose can vote GOOD, since the absence of one defect says little about the others.
RULES = (
    Rule("plain_words", "n_plain_words", "n_words", bad_below=0.8, good_from=0.9),
    Rule("letters", "n_letters", "word_chars", bad_below=0.75, good_from=0.9),
    Rule("stop_words", "n_stop_words", "n_words", bad_below=0.02, good_from=0.1),
    Rule("symbols", "n_symbols", "n_words", bad_above=0.1),
    Rule("letterless_words", "n_letterless_words", "n_words", bad_above=0.2),
    Rule("word_length", "word_chars", "n_words", bad_below=3, bad_above=10),
    Rule("capitals", "n_capitals", "n_letters", bad_above=0.3),
    Rule("exclamations", "n_exclamations", "n_words", bad_above=0.2),
    Rule("sentences", "n_sentences", "n_words", bad_below=0.005, bad_above=0.5),
    Rule("repeated_phrases", "n_repeat_words", "n_words", bad_above=0.35),
    Rule("repeated_lines", "n_dup_lines", "n_lines", bad_above=0.3),
)


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model: the rules, their estimated accuracies and the prior probability of a good document."""

    rules: tuple[Rule, ...]
    accuracies: tuple[float, ...]
    good_share: float

    def quality(self, statistics: Column) -> Column:
        """Return the posterior probability that a document is good."""
        weights = _log_odds(np.array(self.accuracies)).tolist()
        weighted_votes = sum(
            rule.vote(statistics) * weight for rule, weight in zip(self.rules, weights)
        )
        return 1 / (1 + F.exp(-weighted_votes - float(_log_odds(self.good_share))))

    def keeps(self, statistics: Column, threshold: float) -> Column:
        """Return whether a document meets the base requirements and has a quality of at least ``threshold``."""
        return ~fails_base_requirements(statistics) & (
            self.quality(statistics) >= threshold
        )


def fails_base_requirements(statistics: Column) -> Column:
    """Return whether a document is too short or too repetitive to keep, regardless of the votes."""
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def evaluate_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Fit the label model and score each document, reading the texts once.

    A null or empty text has no words and fails the base requirements. If all rules abstain, the quality
    is the prior probability of a good document. The threshold is inclusive.

    Returns:
        One row per document: ``doc_id``, its statistics, ``base_failed``, ``votes`` (a struct with one
        field per rule), the posterior ``quality`` and ``kept``.
    """
    doc_stats = materialise(document_statistics(documents))
    model = fit_label_model(doc_stats, rules)
    statistics = F.col("statistics")
    return doc_stats.select(
        "doc_id",
        "statistics.*",
        fails_base_requirements(statistics).alias("base_failed"),
        F.struct(*[rule.vote(statistics).alias(rule.name) for rule in rules]).alias(
            "votes"
        ),
        model.quality(statistics).alias("quality"),
        model.keeps(statistics, threshold).alias("kept"),
    )


def drop_low_quality_documents(
    documents: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Filter to the documents that :func:`evaluate_quality` keeps. Scans the texts twice to avoid shuffling them."""
    model = fit_label_model(document_statistics(documents), rules)
    return documents.filter(model.keeps(text_statistics(text()), threshold))


def fit_label_model(doc_stats: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate the rules' accuracies from their votes on the rows of ``document_statistics``."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give 1 to {MAX_RULES} rules, not {len(rules)}.")
    vote_cols = [
        rule.vote(F.col("statistics")).cast("byte").alias(f"vote_{i}")
        for i, rule in enumerate(rules)
    ]
    *votes, counts = (
        column.to_numpy()
        for column in doc_stats.groupBy(vote_cols).count().toArrow().columns
    )
    order = np.lexsort(votes)
    accuracies, good_prior = estimate_accuracies(
        np.column_stack(votes)[order], counts[order]
    )
    return LabelModel(tuple(rules), tuple(accuracies.tolist()), good_prior)


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run expectation-maximisation over vote patterns (one per row), weighted by ``counts``.

    Returns:
        The accuracy of each rule, and the estimated fraction of good documents.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    good_prior = 0.5
    n_votes = counts @ (votes != ABSTAIN) + _PRIOR_VOTES
    for _ in range(_MAX_ITERATIONS):
        n_good = counts / (
            1 + np.exp(-votes @ _log_odds(accuracies) - _log_odds(good_prior))
        )
        n_correct = (
            n_good @ (votes == GOOD)
            + (counts - n_good) @ (votes == BAD)
            + _PRIOR_ACCURACY * _PRIOR_VOTES
        )
        prev_params = np.append(accuracies, good_prior)
        accuracies = np.clip(n_correct / n_votes, *_ACCURACY_RANGE)
        good_prior = float((n_good.sum() + 1) / (counts.sum() + 2))
        if np.abs(np.append(accuracies, good_prior) - prev_params).max() < _TOLERANCE:
            break
    return accuracies, good_prior


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
