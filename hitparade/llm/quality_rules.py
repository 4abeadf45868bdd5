"""Document quality by weak supervision.

Each rule looks at one trait of a text and votes *good*, *bad* or abstains.
No rule decides alone: expectation-maximisation over the table of vote
patterns estimates how often each rule is right, and a document is kept when
the posterior probability that it is good is high enough. Everything that
touches documents is a built-in SQL function; what reaches the driver is one
row per distinct vote pattern (at most 3 to the number of rules).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.llm.columns import SPACES, let, words

# Votes of a rule, and what an unsure rule says.
GOOD, BAD, ABSTAIN = 1, -1, 0

# Belief before any document is seen: the share of good documents, and how often
# a rule casts each vote on a good and on a bad document. A bad document has
# one or two faults, so most rules find nothing wrong with it: only votes of
# "bad" say much. The belief weighs as much as the data.
GOOD_SHARE = 0.85
VOTES_ON_GOOD = {GOOD: 0.88, ABSTAIN: 0.10, BAD: 0.02}
VOTES_ON_BAD = {GOOD: 0.50, ABSTAIN: 0.15, BAD: 0.35}
BELIEF_WEIGHT = 1.0


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """How many words lie in a ``width``-word window that occurs at least twice in the text."""
    def hashes(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - (width - 1), F.lit(0))),
                           lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, width))))

    def repeats(h: Column) -> Column:
        """Starts of repeated windows: look few repeated hashes up, sort the places of many."""
        def places(s: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
            return F.array_sort(F.transform(F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1)),
                                            lambda x: x["i"]))

        few = lambda again: F.filter(F.transform(h, lambda x, i: F.when(F.array_contains(again, x), i)),
                                     lambda i: i.isNotNull())
        many = let(F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), places)
        again = let(F.sort_array(h), lambda s: F.array_distinct(F.filter(s, lambda x, k: x == F.get(s, k + 1))))
        return let(again, lambda x: F.when(F.size(x) <= 32, few(x)).otherwise(many))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda at, k: F.when(k == 0, width).otherwise(
            F.least(F.lit(width), at - F.get(starts, k - 1))))
        return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

    return let(let(tokens, hashes), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0)
               .otherwise(let(repeats(h), covered))).cast("long")


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one struct column ``measures`` of counts over the whole text.

    Null text counts as empty: all counts are 0.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    count = lambda pattern: (F.char_length("__rest") - F.char_length(F.regexp_replace("__rest", pattern, ""))).cast("long")
    split = (docs.withColumn("__w", words(F.col(text)))
             .withColumn("__l", F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != ""))
             # what plain prose has little of, so that the counts below read a short string
             .withColumn("__rest", F.regexp_replace(body, "[a-z\\x80-\\x{10FFFF}\\s.,]+", "")))
    return split.withColumn("measures", F.struct(
        F.size("__w").cast("long").alias("n_words"),
        F.char_length(F.array_join("__w", "")).cast("long").alias("word_chars"),
        count("[#*$%&|<>]").alias("n_symbols"),
        (F.size("__l") - F.size(F.array_distinct("__l"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("__w")).alias("n_repeat_words"),
        F.size("__l").cast("long").alias("n_lines"),
        F.size(F.array_distinct("__w")).cast("long").alias("n_distinct_words"),
        count("[A-Z]").alias("n_capitals"),
        count("[!?]").alias("n_shouts"),
        F.char_length("__rest").cast("long").alias("n_unusual"),
    )).drop("__w", "__l", "__rest")


def votes(m: Column) -> dict[str, Column]:
    """Each rule's vote on the measured counts ``m``."""
    def vote(bad: Column, good: Column) -> Column:
        return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)

    n, chars = m["n_words"], m["word_chars"]
    return {
        "symbols": vote(m["n_symbols"] * 100 > chars * 6, m["n_symbols"] * 100 <= chars * 1),
        "characters": vote((m["n_unusual"] - m["n_capitals"]) * 100 > chars * 9,
                           (m["n_unusual"] - m["n_capitals"]) * 100 <= chars * 4),
        "capitals": vote(m["n_capitals"] * 100 > chars * 35, m["n_capitals"] * 100 <= chars * 12),
        "shouting": vote(m["n_shouts"] * 100 > n * 25, m["n_shouts"] * 100 <= n * 4),
        "repetition": vote(m["n_repeat_words"] * 100 > n * 35, m["n_repeat_words"] * 100 <= n * 10),
        "variety": vote(m["n_distinct_words"] * F.sqrt(n.cast("double")) < n * 2.5,
                        m["n_distinct_words"] * F.sqrt(n.cast("double")) >= n * 5),
        "lines": vote(m["n_dup_lines"] * 100 > m["n_lines"] * 30, F.lit(False)),
    }


@dataclass(frozen=True)
class RuleModel:
    """Share of good documents and, per rule and vote, the log odds the vote adds for *good*."""

    good_share: float
    weights: dict[str, dict[int, float]]

    def posterior(self, rule_votes: dict[str, Column]) -> Column:
        """The probability that a document with these votes is good."""
        terms = [F.when(rule_votes[r] == GOOD, w[GOOD]).when(rule_votes[r] == BAD, w[BAD]).otherwise(w[ABSTAIN])
                 for r, w in sorted(self.weights.items())]
        return F.lit(1.0) / (1 + F.exp(-reduce(lambda x, y: x + y, terms, F.lit(log_odds(self.good_share)))))


def log_odds(p: float) -> float:
    return math.log(p / (1 - p))


def fit(patterns: DataFrame, rules: list[str], rounds: int = 50) -> RuleModel:
    """Estimate the rule model from a table with one vote column per rule.

    Without rows the model is the prior belief.
    """
    rows = patterns.groupBy(*rules).count().collect()  # one row per vote pattern: at most 3 ** len(rules)
    total = sum(r["count"] for r in rows)
    share = GOOD_SHARE
    on_good, on_bad = {r: VOTES_ON_GOOD for r in rules}, {r: VOTES_ON_BAD for r in rules}
    weigh = lambda: {r: {v: math.log(on_good[r][v] / on_bad[r][v]) for v in (GOOD, ABSTAIN, BAD)} for r in rules}
    for _ in range(rounds if total else 0):
        weights = weigh()
        good = [r["count"] / (1 + math.exp(-log_odds(share) - sum(weights[x][r[x]] for x in rules))) for r in rows]
        bad = [r["count"] - g for r, g in zip(rows, good)]
        share = (sum(good) + BELIEF_WEIGHT * total * GOOD_SHARE) / (total * (1 + BELIEF_WEIGHT))

        def shares(part: list[float], belief: dict[int, float], rule: str) -> dict[int, float]:
            size = sum(part)
            return {v: (sum(n for n, r in zip(part, rows) if r[rule] == v) + BELIEF_WEIGHT * size * belief[v])
                    / (size * (1 + BELIEF_WEIGHT)) for v in belief}

        on_good = {x: shares(good, VOTES_ON_GOOD, x) for x in rules}
        on_bad = {x: shares(bad, VOTES_ON_BAD, x) for x in rules}
    return RuleModel(share, weigh())


def base_failed(m: Column) -> Column:
    """Texts no vote can save: under 50 words, or over half of the words repeated."""
    return (m["n_words"] < 50) | (m["n_repeat_words"] * 100 > m["n_words"] * 50)


def judged(measured: DataFrame, model: RuleModel, threshold: float = 0.5) -> DataFrame:
    """Rows with ``measures`` gain ``posterior``, ``base_failed`` and ``kept``."""
    m = F.col("measures")
    return (measured.withColumn("posterior", model.posterior(votes(m)))
            .withColumn("base_failed", base_failed(m))
            .withColumn("kept", ~F.col("base_failed") & (F.col("posterior") >= threshold)))


def fit_measured(measured: DataFrame) -> RuleModel:
    """The rule model of documents that carry ``measures``."""
    rule_votes = votes(F.col("measures"))
    return fit(measured.select(*(v.alias(r) for r, v in rule_votes.items())), list(rule_votes))


def keep_good(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that the votes judge good, short ones too, with their own columns."""
    whole = docs.select(F.col(text).alias("text"), F.struct(*docs.columns).alias("document"))  # no column can clash with the rules' own
    measured = measures(whole)
    return judged(measured, fit_measured(measured)).filter(F.col("posterior") >= threshold).select("document.*")
