"""Quality filtering by weak supervision.

Each rule looks at one statistic of a document and votes good (1), bad (-1) or
abstains (0). No rule decides alone: expectation-maximisation over the counts
of vote patterns estimates how often each rule is right and how common good
documents are, and a document's posterior probability of being good replaces
an all-must-pass filter.

The statistics are computed once, natively, and stored as narrow rows. The
patterns are counted in one combinable aggregate with at most ``3 ** rules``
rows whatever the input size, so the fit itself is a few thousand additions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.text import SPACES, body, word_list
from curbside.session import ensure_checkpoint_dir

#: Characters that mark tables, markup and noise rather than prose.
SYMBOLS = "#*$%&|<>"
WINDOW = 3


def with_statistics(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id_col, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``.

    For the last, each window of three words becomes its hash and its start.
    Sorting brings equal windows together, in O(n log n) for any text.
    """
    text = body(text_col)
    lines = docs.select(
        F.col(id_col).alias("id"), word_list(text_col).alias("words"),
        F.length(F.regexp_replace(text, SPACES, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    windows = lines.select(
        "id", "word_chars", "n_symbols", F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(f"""CASE WHEN size(words) > {WINDOW} THEN array_sort(transform(sequence(0, size(words) - {WINDOW}),
            i -> struct(xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)) AS h, i))) END""").alias("sorted"))
    # Equal windows are neighbours now; of those, the starts in order give the words they cover.
    return windows.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.expr(f"""coalesce(aggregate(
            array_sort(transform(array(sorted), s -> transform(
                filter(s, (x, k) -> coalesce(x.h = get(s, k - 1).h, false) OR coalesce(x.h = get(s, k + 1).h, false)), x -> x.i))[0]),
            named_struct('last', -{WINDOW}, 'n', 0L),
            (a, p) -> named_struct('last', p, 'n', a.n + least({WINDOW}, p - a.last)),
            a -> a.n), 0L)""").alias("n_repeat_words"))


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``bad`` holds, else good where ``good`` holds, else abstains."""
    name: str
    good: Callable[[], Column]
    bad: Callable[[], Column]

    def vote(self) -> Column:
        return F.when(self.bad(), -1).when(self.good(), 1).otherwise(0)


RULES = (
    Rule("length", lambda: F.col("n_words") >= 100, lambda: F.col("n_words") < 20),
    Rule("symbols", lambda: _share("n_symbols", "n_words") <= 0.02, lambda: _share("n_symbols", "n_words") > 0.1),
    Rule("markup", lambda: _share("n_symbols", "word_chars") <= 0.005, lambda: _share("n_symbols", "word_chars") > 0.03),
    Rule("lines", lambda: F.col("n_dup_lines") == 0, lambda: _share("n_dup_lines", "n_words") > 0.02),
    Rule("repeats", lambda: _share("n_repeat_words", "n_words") <= 0.05,
         lambda: _share("n_repeat_words", "n_words") > 0.3),
    Rule("word_length", lambda: _share("word_chars", "n_words").between(3.5, 9),
         lambda: ~_share("word_chars", "n_words").between(2.5, 12)),
)


@dataclass(frozen=True)
class VoteModel:
    """Log-odds of a good document: a prior plus a weight per rule and vote."""
    prior: float
    good: tuple[float, ...]
    bad: tuple[float, ...]

    def probability(self, votes: Sequence[Column]) -> Column:
        odds = F.lit(self.prior)
        for vote, good, bad in zip(votes, self.good, self.bad, strict=True):
            odds = odds + F.when(vote == 1, good).when(vote == -1, bad).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_votes(patterns: Sequence[tuple[tuple[int, ...], int]], rules: int, steps: int = 100,
              prior: float = 0.9, passes: tuple[float, float] = (0.95, 0.5)) -> VoteModel:
    """Estimate rule accuracies from ``(votes, count)`` patterns.

    A rule that votes calls good documents good with one probability and bad
    ones with another; abstaining says nothing. The starting point is that most
    documents are good, that good ones seldom break a rule and that bad ones
    break about half of them; it fixes which of the two classes is good. A few
    made-up votes keep estimates off 0 and 1, also without any pattern.
    """
    rate = tuple([x] * rules for x in passes)
    p = prior

    def weights() -> VoteModel:
        return VoteModel(math.log(p / (1 - p)), tuple(math.log(g / b) for g, b in zip(*rate, strict=True)),
                         tuple(math.log((1 - g) / (1 - b)) for g, b in zip(*rate, strict=True)))

    for _ in range(steps):
        model = weights()
        good = bad = 0.0
        up, total = [[0.0] * rules, [0.0] * rules], [[0.0] * rules, [0.0] * rules]
        for votes, n in patterns:
            odds = model.prior + sum(model.good[i] if v > 0 else model.bad[i] for i, v in enumerate(votes) if v)
            q = 1 / (1 + math.exp(-odds))
            good, bad = good + n * q, bad + n * (1 - q)
            for i, v in enumerate(votes):
                if v:
                    for side, share in enumerate((q, 1 - q)):
                        total[side][i] += n * share
                        up[side][i] += n * share * (v > 0)
        p = (good + 10 * prior) / (good + bad + 10)
        rate = tuple([(up[s][i] + 10 * passes[s]) / (total[s][i] + 10) for i in range(rules)] for s in (0, 1))
    return weights()


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rules: Sequence[Rule] = RULES, threshold: float = 0.5) -> DataFrame:
    """One row per document: its statistics, whether it fails the base limits,
    the probability that it is good, and the verdict ``kept``.

    The base limits reject documents of fewer than 50 words and those with more
    than half their words in repeated windows; the others stay when their
    probability reaches ``threshold``. NULL and empty texts have no words and
    fail. Repeated rows are judged alike, row by row; NULL ids are kept as they
    are. An empty table gives an empty result; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    stats = with_statistics(docs, id_col, text_col).checkpoint()
    votes = [rule.vote() for rule in rules]
    names = [f"vote_{rule.name}" for rule in rules]
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # The fit takes the documents that it decides about; at most 3 ** len(rules) patterns reach this process.
    patterns = stats.where(~failed).select(*[v.alias(n) for v, n in zip(votes, names, strict=True)]).groupBy(*names).count().collect()
    model = fit_votes(sorted((tuple(r[:-1]), r[-1]) for r in patterns), len(rules))
    return (stats.withColumn("base_failed", failed).withColumn("good_probability", model.probability(votes))
            .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= threshold)))


def drop_poor(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents whose verdict is ``kept``, with all their columns. Rows that
    share an id, or have none, all stay if one of them does."""
    keep = judge_quality(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("__keep")).distinct()
    return docs.join(keep, docs[id_col].eqNullSafe(keep["__keep"]), "left_semi")
