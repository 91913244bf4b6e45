"""Quality rules: text statistics and a decision list learned from labelled documents.

A rule is a conjunction of thresholds on text statistics, such as "many symbols
and short".  Sequential covering learns the rules one after the other: it grows a
conjunction on one part of the labelled documents until it holds few good ones,
prunes it on the other part, keeps it if it is precise there, sets aside the
documents it covers and starts again.  The list becomes one Spark conditional
expression, so judging a corpus is a single scan.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmend.llm.common import SEPARATORS, WORD, word_array

SYMBOLS = "#*$%&|<>"
WINDOW_DOUBLINGS = 3    # a window that counts as repeated has 2 ** 3 words
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# At most this many labelled documents are used to learn the rules.  They are those
# with the lowest hash of their id, so the choice does not depend on their order.
MAX_LABELLED = 20_000
THRESHOLDS = 24         # candidate thresholds per statistic
MAX_RULES = 6
MAX_CONDITIONS = 3
MIN_PRECISION = 0.95    # share of bad documents a rule must reach on unseen ones
MIN_COVERED = 10        # bad documents a rule must cover

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _without(text: Column, characters: str) -> Column:
    """``text`` less all ``characters``; several times as fast as ``translate`` where they are rare."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _window_hashes(words: Column, doublings: int) -> Column:
    """A 64-bit hash of every window of ``2 ** doublings`` words, in order.

    A window's hash combines those of its two halves.
    """

    def doubled(hashes: Column, half: int) -> Column:
        return _let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + half))))

    hashes = words
    for n in range(doublings):
        hashes = doubled(hashes, 1 << n)
    return F.slice(hashes, F.lit(1), F.greatest(F.size(words) - ((1 << doublings) - 1), F.lit(0)))


def repeated_word_count(words: Column, doublings: int = WINDOW_DOUBLINGS) -> Column:
    """The number of words covered by windows that occur twice or more in ``words``.

    Most texts repeat no window, which a set of the hashes shows; only the others
    sort theirs to find the equal ones.
    """
    window = 1 << doublings

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = _let(placed, lambda p: F.filter(p, lambda x, k: F.coalesce(F.get(p, k - 1)["h"] == x["h"], F.lit(False))
                                                  | F.coalesce(F.get(p, k + 1)["h"] == x["h"], F.lit(False))))
        starts = F.array_sort(F.transform(repeats, lambda x: x["i"]))
        # Each start covers the words up to the next start, or a whole window.
        return _let(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, k: F.least(F.lit(window), F.coalesce(F.get(s, k + 1) - at, F.lit(window)))),
            F.lit(0), lambda total, n: total + n))

    return _let(_window_hashes(words, doublings), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules use; null texts count as empty.

    Columns of ``docs`` that bear the names of the counts are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    by_words = _let(word_array(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n"), repeated_word_count(w).alias("repeated")))
    return (
        docs.withColumn("_by_words", by_words)
        .withColumns({
            "n_words": F.col("_by_words.n"),
            "word_chars": F.length(_without(text, SEPARATORS)).cast("long"),
            "n_symbols": (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long"),
            "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": F.col("_by_words.repeated"),
        })
        .drop("_by_words")
    )


def fails_base_rules() -> Column:
    """Too short, or too much of the text in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


# What a learned condition may test, per word so that length does not matter.
FEATURES: dict[str, Callable[[], Column]] = {
    "n_words": lambda: F.col("n_words").cast("double"),
    "word_length": lambda: F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    "symbols_per_word": lambda: F.col("n_symbols") / F.greatest("n_words", F.lit(1)),
    "dup_lines_per_word": lambda: F.col("n_dup_lines") / F.greatest("n_words", F.lit(1)),
    "repeats_per_word": lambda: F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = FEATURES[self.feature]()
        return value > self.threshold if self.above else value <= self.threshold

    def holds(self, row: dict) -> bool:
        return (row[self.feature] > self.threshold) == self.above


Rule = tuple[Condition, ...]


def _bad_and_good(rule: Sequence[Condition], rows: list[dict]) -> tuple[int, int]:
    covered = [row["bad"] for row in rows if all(c.holds(row) for c in rule)]
    return sum(covered), len(covered) - sum(covered)


def _precision(rule: Sequence[Condition], rows: list[dict]) -> float:
    """The share of bad documents, smoothed so that a rule covering few scores low."""
    bad, good = _bad_and_good(rule, rows)
    return bad / (bad + good + 1)


def _below(values: list[float], value: float) -> float:
    """The middle between ``value`` and the next smaller one of the sorted ``values``."""
    at = bisect_left(values, value)
    return (values[at - 1] + value) / 2 if at else value - 1.0


def _grow(rows: list[dict], candidates: list[Condition], max_conditions: int) -> Rule:
    rule: Rule = ()
    while len(rule) < max_conditions and any(not row["bad"] for row in rows):
        best = max(candidates, key=lambda c: _precision((c,), rows))
        if _precision((best,), rows) <= _precision((), rows):
            break
        rule += (best,)
        rows = [row for row in rows if best.holds(row)]
    return rule


def _prune(rule: Rule, rows: list[dict]) -> Rule:
    """The leading conditions of ``rule`` that do best on documents it was not grown on."""
    starts = [rule[:n] for n in range(1, len(rule) + 1)]
    return max(starts, key=lambda r: (_precision(r, rows), -len(r)), default=())


def learn_rules(
    statistics: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    max_rules: int = MAX_RULES,
    max_conditions: int = MAX_CONDITIONS,
    min_precision: float = MIN_PRECISION,
    min_covered: int = MIN_COVERED,
) -> list[Rule]:
    """The ordered rules that tell documents of quality 0 from those of quality 1.

    ``statistics`` holds ``doc_id`` and the counts of ``text_statistics``; it is
    joined with ``labels`` (``doc_id``, ``quality``).  At most ``max_labelled``
    rows reach the Spark driver.  Null labels are left out; without labels, or
    without a rule precise enough, the list is empty and rejects nothing.
    """
    chosen = F.xxhash64(F.col("doc_id").cast("string"), F.lit("labelled"))
    rows = [row.asDict() for row in (
        statistics.where(~fails_base_rules())
        .join(labels.where("quality is not null").select("doc_id", (F.col("quality") == 0).alias("bad")), "doc_id")
        .select(chosen.alias("order"), "bad", *[value().alias(name) for name, value in FEATURES.items()])
        .orderBy("order", "bad", *FEATURES).limit(max_labelled).collect())]
    growing = [row for row in rows if row["order"] % 3]
    pruning = [row for row in rows if not row["order"] % 3]
    candidates = []
    for feature in FEATURES:
        values = sorted(row[feature] for row in growing)
        # Thresholds lie halfway between neighbouring values, at evenly spaced ranks
        # among all documents and among the bad ones.
        bad = sorted(row[feature] for row in growing if row["bad"])
        steps = {_below(values, ranked[len(ranked) * k // THRESHOLDS])
                 for ranked in (values, bad) if ranked for k in range(THRESHOLDS)}
        candidates += [Condition(feature, above, t) for t in sorted(steps) for above in (True, False)]

    rules: list[Rule] = []
    while len(rules) < max_rules and candidates:
        rule = _prune(_grow(growing, candidates, max_conditions), pruning)
        bad, good = _bad_and_good(rule, pruning)
        if not rule or bad + _bad_and_good(rule, growing)[0] < min_covered or bad < min_precision * (bad + good) or not bad:
            break
        rules.append(rule)
        growing = [row for row in growing if not all(c.holds(row) for c in rule)]
        pruning = [row for row in pruning if not all(c.holds(row) for c in rule)]
    return rules


def rejecting_rule(rules: Sequence[Rule]) -> Column:
    """The number, from 1, of the first rule that rejects a document, else null."""
    number = F.lit(None).cast("int")
    for n, rule in reversed(list(enumerate(rules, 1))):
        fits = F.lit(True)
        for condition in rule:
            fits = fits & condition.column()
        number = F.when(fits, F.lit(n)).otherwise(number)
    return number


def judge(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The result of ``text_statistics`` with ``base_failed``, ``rule`` and ``kept``.

    ``rule`` is the number of the learned rule that rejects a document, if any.  Null
    and blank texts have no words and fail the base rules.  Every row is judged by
    itself, so repeated rows are judged alike and an empty table gives no rows.
    """
    judged = statistics.withColumns({"base_failed": fails_base_rules(), "rule": rejecting_rule(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
