"""Learn interpretable quality rules from labelled documents.

Sequential covering (Fürnkranz and Widmer, 1994; Cohen, 1995) grows one conjunction of thresholds
at a time on a growing set, prunes it on a held-out pruning set, and removes the examples it covers.
The ordered rules are compiled into a single Spark ``CASE`` expression over the text statistics.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame

from filingworks.functions.expressions import with_sql_columns
from filingworks.llm.samples import SampleLimits, build_labelled_sample
from filingworks.llm.text_statistics import RATIO_COLUMNS, with_statistics

BASE_RULE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


class Threshold(NamedTuple):
    """A rule condition: ``statistic > bound`` if ``above`` is true, otherwise ``statistic <= bound``."""

    statistic: str
    above: bool
    bound: float

    @property
    def sql(self) -> str:
        """The condition as a Spark SQL predicate."""
        return f"{self.statistic} {'>' if self.above else '<='} {self.bound!r}D"


def _pick_round_threshold(low: float, high: float) -> float:
    """Return a number with few significant digits in the middle half of the interval from ``low`` to ``high``."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            bound
            for bound in candidates
            if bound < high and abs(bound - midpoint) <= (high - low) / 4
        ),
        float(low),
    )


@dataclass(frozen=True)
class _RuleTrainingSet:
    statistics: Mapping[str, np.ndarray]
    bad: np.ndarray

    def covered(self, rule: list[Threshold], mask: np.ndarray) -> np.ndarray:
        for statistic, above, bound in rule:
            mask = mask & ((self.statistics[statistic] > bound) == above)
        return mask

    def tally(self, mask: np.ndarray) -> tuple[int, int]:
        return int((mask & self.bad).sum()), int((mask & ~self.bad).sum())

    def best_threshold(self, mask: np.ndarray) -> Threshold | None:
        """Return the threshold with the highest FOIL gain, breaking ties by the widest relative margin."""
        is_bad, candidates = self.bad[mask], []
        for statistic, column in self.statistics.items():
            values, value_ids = np.unique(column[mask], return_inverse=True)
            bad_below = np.bincount(value_ids, is_bad).cumsum()[:-1]
            total_below = np.bincount(value_ids).cumsum()[:-1]
            sides = (False, bad_below, total_below), (
                True,
                is_bad.sum() - bad_below,
                len(is_bad) - total_below,
            )
            for above, n_bad, n_total in sides if len(values) > 1 else ():
                gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_total / is_bad.mean())
                low, high = values[gains.argmax() :][:2]
                margin = (high - low) / (values[-1] - values[0])
                candidates.append(
                    (
                        round(gains.max(), 9),
                        margin,
                        Threshold(statistic, above, _pick_round_threshold(low, high)),
                    )
                )
        gain, _, threshold = max(candidates, default=(0, 0, None))
        return threshold if gain > 0 else None

    def grow(self, mask: np.ndarray, max_conditions: int) -> list[Threshold]:
        rule = []
        while (
            len(rule) < max_conditions
            and all(self.tally(mask))
            and (threshold := self.best_threshold(mask))
        ):
            rule.append(threshold)
            mask = self.covered([threshold], mask)
        return rule

    def prune(
        self, rule: list[Threshold], pruning_mask: np.ndarray, full_mask: np.ndarray
    ) -> list[Threshold]:
        """Return the rule prefix that scores best on the pruning set. Ties use the full set, then the shortest prefix."""

        def score_prefix(prefix: list[Threshold]) -> list[int]:
            counts = (
                self.tally(self.covered(prefix, mask))
                for mask in (pruning_mask, full_mask)
            )
            return [n_bad - n_good for n_bad, n_good in counts]

        return max(
            (rule[:length] for length in range(1, len(rule) + 1)),
            key=score_prefix,
            default=[],
        )


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of learned rejection rules, applied after a fixed Spark SQL ``base_rule``."""

    rules: tuple[tuple[Threshold, ...], ...] = ()
    base_rule: str = BASE_RULE

    @classmethod
    def learn(
        cls,
        statistics: Mapping[str, np.ndarray],
        is_bad: np.ndarray,
        max_rules: int = 16,
        max_conditions: int = 4,
        min_covered: int = 3,
        min_precision: float = 0.8,
        patience: int = 5,
    ) -> Self:
        """Learn rules for the examples flagged by ``is_bad`` using sequential covering.

        A rule is accepted if it covers at least ``min_covered`` previously uncovered bad examples with at
        least ``min_precision``. Learning stops early once ``patience`` random splits have yielded no such rule.
        """
        examples = _RuleTrainingSet(statistics, is_bad)
        remaining = np.ones(len(is_bad), bool)
        rules = []
        rng = np.random.default_rng(0)
        while (
            patience
            and len(rules) < max_rules
            and (remaining & is_bad).sum() >= min_covered
        ):
            pruning_mask = remaining & (rng.random(len(is_bad)) < 1 / 3)
            rule = examples.prune(
                examples.grow(remaining & ~pruning_mask, max_conditions),
                pruning_mask,
                remaining,
            )
            covered = examples.covered(rule, remaining)
            n_bad, n_good = examples.tally(covered)
            if rule and n_bad >= max(min_covered, min_precision * (n_bad + n_good)):
                rules.append(tuple(rule))
                remaining = remaining & ~covered
            else:
                patience -= 1
        return cls(tuple(rules))

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        base_rule: str = BASE_RULE,
        sample_size: SampleLimits = SampleLimits(),
        id_column: str = "doc_id",
        text_column: str = "text",
        **learn_kwargs: float,
    ) -> Self:
        """Run :meth:`learn` on a sample capped at ``sample_size``, where label 0 marks a bad document.

        Examples matching the base rule are filtered out first. No rules are learned unless both classes remain.
        """
        sample = build_labelled_sample(
            docs, labels, [label_column], sample_size, id_column, text_column
        )
        feature_columns = ["n_words", *RATIO_COLUMNS]
        table = (
            with_statistics(sample)
            .where(f"NOT ({base_rule})")
            .selectExpr(*feature_columns, "labels[0] = 0 AS bad")
            .toArrow()
        )
        table = table.sort_by([(name, "ascending") for name in table.column_names])
        learned = cls.learn(
            {name: table[name].to_numpy() for name in feature_columns},
            table["bad"].to_numpy(),
            **learn_kwargs,
        )
        return cls(learned.rules, base_rule)

    @property
    def sql(self) -> str:
        """A Spark SQL expression for the 1-based index of the first matching rule, or null if none match."""
        cases = (
            f"WHEN {' AND '.join(condition.sql for condition in rule)} THEN {n}"
            for n, rule in enumerate(self.rules, 1)
        )
        return f"CASE {' '.join(cases)} END" if self.rules else "CAST(NULL AS INT)"

    def apply(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add the text statistics, ``base_failed``, ``kept`` and ``rule_no`` (the first matching learned rule).

        A document is kept if it matches neither the base rule nor any learned rule. A null or empty text
        has no words, so the default base rule rejects it. Statistics are computed on the full text.
        An empty input returns an empty DataFrame.
        """
        evaluated = with_sql_columns(
            with_statistics(docs, text_column),
            base_failed=self.base_rule,
            rule_no=self.sql,
        )
        return with_sql_columns(evaluated, kept="NOT base_failed AND rule_no IS NULL")
