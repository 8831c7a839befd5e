"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Labelled documents are split in two. The tuning part proposes a ladder of ever stricter cutoffs.
The holdout then tests the rungs in order, per stratum, with exact binomial tests, and a stratum
gets the best rung before the first that fails. Testing in a fixed sequence needs no correction
for the number of rungs, and Bonferroni's covers the strata. This is the Learn then Test procedure
(Angelopoulos et al., 2021). Only built-in expressions are used.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_position,
    bool_or,
    col,
    count_if,
    exp,
    floor,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from spanloom.llm.arrays import WORD_PATTERN, bind, index_range, split_words
from spanloom.llm.frames import (
    never_broadcast,
    restore_columns,
    row_key,
    set_aside,
    text_or_empty,
)
from spanloom.operators.skew import lookup_join
from spanloom.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_digits",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# A rule's cutoff is one of this many steps between its most lenient and its strictest value.
_CUTOFF_STEPS = 64

# For each rung, how many bad documents a cutoff must catch to be worth one good document.
_TRADEOFF_WEIGHTS = (1_000_000, 64, 16, 4, 1)


@dataclass(frozen=True)
class Rule:
    """Rejects documents whose ratio of two statistics lies beyond a cutoff.

    The cutoff is sought from ``lenient`` to ``strict``; "beyond" is the side of ``lenient``.
    """

    name: str
    numerator: str
    denominator: str
    lenient: float
    strict: float

    def first_failing_step(self) -> Column:
        """The most lenient step, from 1, that rejects a document; above all steps if none does."""
        ratio = try_divide(self.numerator, self.denominator)
        steps = (
            floor((ratio - self.lenient) / (self.strict - self.lenient) * _CUTOFF_STEPS)
            + 1
        )
        return greatest(least(steps, lit(_CUTOFF_STEPS + 1)), lit(1)).cast("int")

    def cutoff(self, step: Column) -> Column:
        """The ratio at a step. Step 0 turns the rule off and has none."""
        return when(
            step > 0, self.lenient + (self.strict - self.lenient) * step / _CUTOFF_STEPS
        )


RULES = (
    Rule("many_symbols", "n_symbols", "n_words", lenient=1.0, strict=0.02),
    Rule("many_capitals", "n_capitals", "word_chars", lenient=0.9, strict=0.1),
    Rule("many_digits", "n_digits", "word_chars", lenient=0.9, strict=0.1),
    Rule("long_words", "word_chars", "n_words", lenient=20.0, strict=6.0),
    Rule("short_words", "word_chars", "n_words", lenient=1.5, strict=4.0),
    Rule("repeated_lines", "n_dup_lines", "n_lines", lenient=0.9, strict=0.1),
    Rule("repeated_words", "n_repeat_words", "n_words", lenient=0.5, strict=0.1),
)


@dataclass(frozen=True)
class RiskControl:
    """With probability ``confidence``, no stratum loses over ``max_false_rejection`` of its good.

    The share is of good documents that pass the base rules and are drawn like the labelled ones.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    holdout_share: float = 0.6
    rules: Sequence[Rule] = RULES
    seed: int = 0

    def __post_init__(self) -> None:
        shares = (self.max_false_rejection, self.confidence, self.holdout_share)
        if not all(0 < share < 1 for share in shares) or not self.rules:
            raise ValueError(
                f"shares must lie between 0 and 1, and there must be a rule: {self}"
            )

    def stratum_key(self) -> Column:
        """The stratum in a form that can be joined on even when it is null."""
        return array(col(self.stratum).cast("string"))


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur more than once."""

    def covered(starts: Column) -> Column:
        fresh = transform(starts, lambda start, at: start - get(starts, at - 1))
        return aggregate(fresh, lit(0), lambda total, step: total + least(step, lit(3)))

    def repeated(windows: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            before = get(windows, at - 1)
            after = get(windows, at + 1)
            return (window.hash == before.hash) | (window.hash == after.hash)

        return bind(sort_array(F.filter(windows, has_twin)["start"]), covered)

    def count(hashes: Column) -> Column:
        placed = transform(
            hashes, lambda h, at: struct(h.alias("hash"), at.alias("start"))
        )
        any_repeat = size(array_distinct(hashes)) < size(hashes)
        return when(any_repeat, bind(sort_array(placed), repeated)).otherwise(0)

    starts = index_range(size(words) - 2)
    return bind(
        transform(starts, lambda at: xxhash64(words[at], words[at + 1], words[at + 2])),
        count,
    )


def compute_quality_statistics(
    docs: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """A stored table of the :data:`STATISTICS` and ``base_failed`` of each distinct document."""
    text = text_or_empty()

    def statistics(words: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_digits": regexp_count(text, lit(r"[0-9]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(*(values[name].cast("long").alias(name) for name in STATISTICS))

    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    measured = bind(
        split_words(text), lambda w: bind(worded_lines, lambda ls: statistics(w, ls))
    )
    too_short = col("n_words") < MIN_WORDS
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    keys = row_key().alias("key"), control.stratum_key().alias("stratum_key")
    return materialize(
        docs.select("doc_id", *keys, inline_outer(array(measured)))
        .distinct()
        .withColumn("base_failed", too_short | too_repetitive)
    )


def binomial_cdf(events: Column, trials: Column, chance: float) -> Column:
    """The exact probability of at most ``events`` in ``trials``, summed in logarithms."""

    def add_term(sums: Column, done: Column) -> Column:
        term = (
            sums.term
            + log((trials - done) / (done + 1))
            + math.log(chance / (1 - chance))
        )
        total = greatest(sums.total, term) + log1p(exp(-F.abs(sums.total - term)))
        return struct(term.alias("term"), total.alias("total"))

    no_event = trials * math.log1p(-chance)
    first = struct(no_event.alias("term"), no_event.alias("total"))
    return aggregate(index_range(events), first, add_term, lambda sums: exp(sums.total))


def _failing_steps(control: RiskControl) -> Column:
    return array(*(rule.first_failing_step() for rule in control.rules))


def _propose_cutoff_candidates(tuning: DataFrame, rules: int) -> list[list[int]]:
    """For every rung, each rule's step. At most two counts per rule and step are fetched."""
    counts = (
        tuning.select("good", posexplode("failing"))
        .groupBy("pos", "col", "good")
        .count()
    )
    rejected: dict[tuple, int] = defaultdict(
        int, {row[:3]: row[3] for row in counts.collect()}
    )

    def best_step(rule: int, rate: int) -> int:
        worth = [0]
        for step in range(1, _CUTOFF_STEPS + 1):
            caught = rejected[rule, step, False]
            lost = rejected[rule, step, True]
            worth.append(worth[-1] + caught - rate * lost)
        best = [step for step, value in enumerate(worth) if value == max(worth)]
        return best[len(best) // 2] if max(worth) > 0 else 0

    return [
        [best_step(rule, rate) for rule in range(rules)] for rate in _TRADEOFF_WEIGHTS
    ]


def _violations(failing: Column, steps: Column) -> Column:
    return zip_with(failing, steps, lambda first_failing, step: first_failing <= step)


def _certify_cutoffs(
    holdout: DataFrame, ladder: list[list[int]], control: RiskControl
) -> DataFrame:
    """Per stratum, the most useful of the rungs that the ``holdout``'s good documents vouch for."""
    rungs = [lit(rung) for rung in ladder]
    good = col("good")
    rejections = [array_max(_violations(col("failing"), rung)) for rung in rungs]
    tallies, measured = materialize_with_metrics(
        holdout.groupBy("stratum_key").agg(
            count_if(good).alias("good_documents"),
            array(*(count_if(good & rejected) for rejected in rejections)).alias(
                "lost"
            ),
            array(*(count_if(~good & rejected) for rejected in rejections)).alias(
                "caught"
            ),
        ),
        strata=F.count("*"),
    )
    level = (1 - control.confidence) / max(measured["strata"], 1)

    def is_safe(lost: Column) -> Column:
        return (
            binomial_cdf(lost, col("good_documents"), control.max_false_rejection)
            <= level
        )

    certified = (
        array_position(array_append(transform("lost", is_safe), False), False) - 1
    )
    worth = F.slice(
        zip_with("caught", "lost", lambda bad, fine: bad - fine), 1, certified
    )
    rung = (array_position("worth", array_max("worth")) - 1).cast("int")
    steps = col("steps")
    cutoffs = (
        rule.cutoff(steps[at]).alias(rule.name) for at, rule in enumerate(control.rules)
    )
    return (
        tallies.withColumn("worth", worth)
        .filter(size("worth") > 0)
        .withColumns({"steps": get(array(*rungs), rung), "lost": get("lost", rung)})
        .select(
            "stratum_key",
            "steps",
            struct(*cutoffs).alias("cutoffs"),
            "good_documents",
            col("lost").alias("false_rejections"),
        )
    )


def calibrate(
    measured: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """The certified ``cutoffs`` of each stratum, with the holdout counts that back them.

    ``measured`` comes from :func:`measure`. ``labels`` has ``doc_id`` and ``quality``, 1 for good
    and 0 for bad, and all of them are used. Labels with a null are ignored, and an id with both
    verdicts counts as good. A stratum with too few labels to certify any cutoff has no row.
    """
    verdicts = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(bool_or(col("quality") == 1).alias("good"))
    )
    examples = materialize(
        measured.filter(~col("base_failed"))
        .select("doc_id", "stratum_key", _failing_steps(control).alias("failing"))
        .join(never_broadcast(verdicts), "doc_id")
    )
    draw = pmod(xxhash64("doc_id", lit(control.seed)), lit(1_000)) / 1_000
    held_out = draw < control.holdout_share
    ladder = _propose_cutoff_candidates(examples.filter(~held_out), len(control.rules))
    certified = materialize(
        _certify_cutoffs(examples.filter(held_out), ladder, control)
    )
    drop_materialized(examples)
    return certified


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Judge every document by the base rules and by its stratum's cutoffs from :func:`calibrate`.

    Adds the :data:`STATISTICS`, ``base_failed`` (under 50 words, or over half of them in repeated
    three-word windows), the names of the ``failed_rules``, and ``kept``. Other columns pass
    through, unless they have one of those names.

    A null text has no words and fails the base rules. Null is a stratum like any other, and a
    stratum without certified cutoffs is held to the base rules alone. A row with a null id has no
    label but is judged. Repeated rows agree, and count once in the calibration. An empty table
    gives an empty one.
    """
    rows = set_aside(docs, "doc_id", "text", control.stratum)
    measured = compute_quality_statistics(rows, control)
    steps = calibrate(measured, labels, control).select("stratum_key", "steps")
    names = lit([rule.name for rule in control.rules])
    failed_rules = bind(
        _violations(_failing_steps(control), col("steps")),
        lambda violated: F.filter(names, lambda _, at: violated[at]),
    )
    verdicts = (
        lookup_join(
            measured.drop("doc_id"), steps, ["stratum_key"], "left", spread_by=["key"]
        )
        .withColumn("failed_rules", failed_rules)
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )
    keyed = rows.withColumns({"key": row_key(), "stratum_key": control.stratum_key()})
    judged = keyed.join(never_broadcast(verdicts), ["key", "stratum_key"], "left")
    return restore_columns(
        judged, docs, *STATISTICS, "base_failed", "failed_rules", "kept"
    )
