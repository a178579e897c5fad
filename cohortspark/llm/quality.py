"""Document quality scoring by weak supervision (Dawid and Skene, 1979; Ratner et al., 2016), without UDFs.

Each labeling rule votes good, votes bad or abstains. Rule accuracies are not configured: expectation-maximisation (EM)
estimates them from how the rules agree over the whole corpus. Documents are filtered on their posterior probability
of being good, so a single unreliable rule cannot reject one. Fitting needs only the count of each vote pattern, and
``r`` rules produce at most ``3 ** r`` patterns.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from cohortspark.functions.sql_text import array, columns
from cohortspark.llm.corpus import WORD_PATTERN, PassthroughColumns, split_words
from cohortspark.operators.partitions import repartition_small_input
from cohortspark.scratch import materialize

GOOD, BAD = 1, -1
MAX_RULES = 11
REPEAT_WINDOW = 8
BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

Rates = dict[int, float]
"""Frequency of each vote for one rule; the key 0 means abstain."""
Patterns = Sequence[tuple[Sequence[int], int]]
"""Observed vote patterns and their document counts."""


class LabelingRule(NamedTuple):
    """SQL predicates on text statistics that trigger a good or bad vote. The rule abstains if neither holds."""

    name: str
    good: str
    bad: str


RULES = (
    LabelingRule(
        "symbols", good="n_symbols < 0.02 * n_words", bad="n_symbols > 0.1 * n_words"
    ),
    LabelingRule(
        "letters",
        good="n_letters > 0.9 * word_chars",
        bad="n_letters < 0.75 * word_chars",
    ),
    LabelingRule(
        "words_without_letters",
        good="n_bare_words < 0.05 * n_words",
        bad="n_bare_words > 0.2 * n_words",
    ),
    LabelingRule("capitals", good="false", bad="n_capitals > 0.5 * n_letters"),
    LabelingRule(
        "mark_runs",
        good="n_mark_runs < 0.01 * n_words",
        bad="n_mark_runs > 0.1 * n_words",
    ),
    LabelingRule(
        "word_length",
        good="word_chars > 3.5 * n_words AND word_chars < 7 * n_words",
        bad="word_chars < 3 * n_words OR word_chars > 10 * n_words",
    ),
    LabelingRule("duplicate_lines", good="false", bad="n_dup_lines > 0.3 * n_lines"),
    LabelingRule(
        "repeated_passages", good="false", bad="n_repeat_words > 0.3 * n_words"
    ),
    LabelingRule(
        "vocabulary",
        good="n_distinct_words > pow(n_words, 0.9)",
        bad="n_distinct_words < pow(n_words, 0.7)",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's vote probabilities given a good or a bad one."""

    good_share: float
    on_good: tuple[Rates, ...]
    on_bad: tuple[Rates, ...]

    @classmethod
    def assumed(cls, n_rules: int) -> "LabelModel":
        """Return the prior EM starts from: most documents are good, and a bad vote outweighs a good vote."""
        return cls(
            0.8,
            ({GOOD: 0.6, 0: 0.39, BAD: 0.01},) * n_rules,
            ({GOOD: 0.3, 0: 0.3, BAD: 0.4},) * n_rules,
        )

    @classmethod
    def fit(
        cls, patterns: Patterns, n_rules: int, prior_weight: float = 10
    ) -> "LabelModel":
        """Fit the model to vote pattern counts with EM. The prior counts as ``prior_weight`` documents."""
        model, n_docs, prev_n_good = (
            cls.assumed(n_rules),
            sum(n for _, n in patterns),
            [math.inf] * len(patterns),
        )
        while True:
            n_good = [count * model.posterior(votes) for votes, count in patterns]
            if (
                sum(
                    abs(new - old) for new, old in zip(n_good, prev_n_good, strict=True)
                )
                <= 1e-7 * n_docs
            ):
                return model
            model, prev_n_good = (
                cls._most_likely(patterns, n_good, n_rules, prior_weight),
                n_good,
            )

    @classmethod
    def _most_likely(
        cls, patterns: Patterns, n_good: list[float], n_rules: int, prior_weight: float
    ) -> "LabelModel":
        """Run the M-step, given the expected number of good documents for each pattern."""
        prior = cls.assumed(n_rules)

        def count_votes(
            weights: list[float], prior_rates: tuple[Rates, ...]
        ) -> list[Rates]:
            counts = [
                {vote: prior_weight * rate for vote, rate in rule.items()}
                for rule in prior_rates
            ]
            for (votes, _), weight in zip(patterns, weights, strict=True):
                for rule_counts, vote in zip(counts, votes, strict=True):
                    rule_counts[vote] += weight
            return counts

        n_bad = [
            count - good for (_, count), good in zip(patterns, n_good, strict=True)
        ]
        good_share = (sum(n_good) + prior_weight * prior.good_share) / (
            sum(n_good) + sum(n_bad) + prior_weight
        )
        rates = map(
            _estimate_vote_rates,
            count_votes(n_good, prior.on_good),
            count_votes(n_bad, prior.on_bad),
        )
        return cls(good_share, *zip(*rates, strict=True))

    def accuracy(self, rule_idx: int) -> float:
        """Return a rule's estimated accuracy, excluding abstentions."""
        p_good = self.good_share
        p_bad = 1 - self.good_share
        p_correct = (
            p_good * self.on_good[rule_idx][GOOD] + p_bad * self.on_bad[rule_idx][BAD]
        )
        return p_correct / (
            p_correct
            + p_good * self.on_good[rule_idx][BAD]
            + p_bad * self.on_bad[rule_idx][GOOD]
        )

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the probability that a document with these votes is good."""
        return 1 / (
            1
            + math.exp(
                -self._prior_log_odds()
                - sum(map(self._evidence, range(len(votes)), votes))
            )
        )

    def posterior_sql(self, votes_sql: str) -> str:
        """Build a SQL expression that computes :meth:`posterior` from an array of votes."""
        terms = [
            f"{array(f'{self._evidence(rule_idx, vote)!r}D' for vote in (BAD, 0, GOOD))}[{votes_sql}[{rule_idx}] + 1]"
            for rule_idx in range(len(self.on_good))
        ]
        return (
            f"1 / (1 + exp(-({' + '.join([f'{self._prior_log_odds()!r}D', *terms])})))"
        )

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self, rule_idx: int, vote: int) -> float:
        return math.log(self.on_good[rule_idx][vote] / self.on_bad[rule_idx][vote])


class QualityResult(NamedTuple):
    """Scored documents and the label model fitted to them."""

    rows: DataFrame
    model: LabelModel


def score_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = RULES,
    min_quality: float = 0.5,
    *,
    keep_text: bool = True,
) -> QualityResult:
    """Add the ``REPORTED`` statistics, the rules' ``votes``, the posterior ``quality``, ``base_failed`` and ``kept``.

    A document fails the base check if it has fewer than 20 words, or over 30% of them are in 8-grams repeated within
    it. It is kept if it passes and its quality is at least ``min_quality``. Statistics are computed once and the rows
    are materialized to scratch storage; ``keep_text=False`` omits the text from both those rows and the result.

    Null text is treated as empty: all counts are 0, every rule abstains and the base check fails. Texts are never
    truncated. Duplicate rows are counted and scored individually. Empty input returns no rows and the prior model.
    Other columns pass through.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"Give 1 to {MAX_RULES} rules, so that the patterns of their votes stay few."
        )
    passthrough = PassthroughColumns(docs, "text")
    votes_sql = array(
        f"CASE WHEN {rule.bad} THEN {BAD} WHEN {rule.good} THEN {GOOD} ELSE 0 END"
        for rule in rules
    )
    text_sql = "text" if keep_text else "string(NULL) AS text"
    stats_df = with_text_statistics(repartition_small_input(passthrough.rows))
    votes_df = materialize(
        stats_df.selectExpr(
            text_sql, *passthrough.others, *REPORTED, f"{votes_sql} AS votes"
        )
    )

    model = LabelModel.fit(
        sorted(map(tuple, votes_df.groupBy("votes").count().collect())), len(rules)
    )
    scored_df = votes_df.select(
        "*", *columns(quality=model.posterior_sql("votes"), base_failed=BASE_FAILED)
    )
    outputs = {name: name for name in (*REPORTED, "votes", "quality", "base_failed")}
    rows = passthrough.restore(
        scored_df,
        **outputs,
        kept=f"NOT base_failed AND quality >= {float(min_quality)!r}D",
    )
    return QualityResult(rows if keep_text else rows.drop("text"), model)


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the count columns that labeling rules can reference."""

    def count_chars(pattern: str) -> str:
        return f"length(_text) - length(regexp_replace(_text, r'{pattern}+', ''))"

    temp_exprs = {
        "_text": "coalesce(text, '')",
        "_words": split_words("text"),
        "_lines": rf"filter(split(coalesce(text, ''), '\n'), line -> line RLIKE {WORD_PATTERN})",
    }
    counts = {
        "n_words": "size(_words)",
        "word_chars": "length(concat_ws('', _words))",
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_lines": "size(_lines)",
        "n_dup_lines": "size(_lines) - size(array_distinct(_lines))",
        "n_repeat_words": _count_repeated_words("_words"),
        "n_distinct_words": "size(array_distinct(transform(_words, word -> xxhash64(word))))",
        "n_letters": r"length(regexp_replace(_text, r'[^\p{L}\p{M}]+', ''))",
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_bare_words": r"regexp_count(_text, r'(?<!\S)[^\s\p{L}]++(?!\S)')",
        "n_mark_runs": r"regexp_count(_text, r'[!?#*$%&|<>]{2,}')",
    }
    split_df = docs.select("*", *columns(**temp_exprs))
    return split_df.select(
        "*", *columns(**{name: f"bigint({sql})" for name, sql in counts.items()})
    ).drop(*temp_exprs)


def _estimate_vote_rates(on_good: Rates, on_bad: Rates) -> tuple[Rates, Rates]:
    """Return maximum-likelihood rates from one rule's vote counts, subject to P(abstain | bad) <= P(abstain | good)."""
    totals = sum(on_good.values()), sum(on_bad.values())
    abstain_rates = on_good[0] / totals[0], on_bad[0] / totals[1]
    if abstain_rates[1] > abstain_rates[0]:
        abstain_rates = ((on_good[0] + on_bad[0]) / sum(totals),) * 2
    return tuple(
        {
            0: rate,
            **{
                vote: (1 - rate) * counts[vote] / (counts[GOOD] + counts[BAD])
                for vote in (GOOD, BAD)
            },
        }
        for counts, rate in zip((on_good, on_bad), abstain_rates, strict=True)
    )


def _let(name: str, value: str, body: str) -> str:
    """Build a SQL expression that binds ``value`` to ``name`` in ``body``, so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _count_repeated_words(words: str) -> str:
    """Build a SQL expression that counts the words covered by n-grams occurring more than once in a text.

    Most texts have no repeats, which a cheap check on the n-gram hashes confirms. For the rest, the n-grams are sorted
    to find duplicates.
    """
    starts = f"sequence(1, size({words}) - {REPEAT_WINDOW - 1})"
    hashes = f"transform({starts}, i -> xxhash64(slice(names, i, {REPEAT_WINDOW})))"
    n_hashes = _let(
        "names",
        f"transform({words}, word -> xxhash64(word))",
        f"size(array_distinct({hashes}))",
    )

    ngram = f"struct(concat_ws(' ', slice({words}, i, {REPEAT_WINDOW})) AS content, i AS start)"
    is_duplicate = "one.content = get(sorted, i - 1).content OR one.content = get(sorted, i + 1).content"
    duplicate_starts = f"sort_array(transform(filter(sorted, (one, i) -> {is_duplicate}), one -> one.start))"
    duplicate_starts = _let(
        "sorted", f"sort_array(transform({starts}, i -> {ngram}))", duplicate_starts
    )
    new_word_counts = f"transform(repeated, (start, i) -> least(start - get(repeated, i - 1), {REPEAT_WINDOW}))"
    n_covered = _let(
        "repeated",
        duplicate_starts,
        f"aggregate({new_word_counts}, 0, (total, n) -> total + n)",
    )
    all_distinct = f"size({words}) <= {REPEAT_WINDOW} OR {n_hashes} = size({words}) - {REPEAT_WINDOW - 1}"
    return f"IF({all_distinct}, 0, {n_covered})"
