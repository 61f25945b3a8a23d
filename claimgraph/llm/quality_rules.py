"""Rule-based quality filtering as a short-circuit cascade, with built-in functions only.

Each rule is timed on a sample, and the rules that reject most per second go first. A document meets
a rule only if all earlier ones let it pass. The order changes the cost, but never who is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from time import perf_counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from claimgraph.llm.documents import (
    WHITESPACE_CLASS,
    bind_once,
    numbers,
    text_or_empty,
    split_words,
)
from claimgraph.scratch import materialize, release

SAMPLE_ROWS = 1000
BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_PHRASE_WORDS = 3
_MIN_TIMING_SECONDS = 1e-3

Metrics = Mapping[str, Column]


def _filter_duplicates_by(items: Column, value: Callable[[Column], Column]) -> Column:
    """The ``items`` that share their ``value`` with another. They must sort by it first."""

    def among(ordered: Column) -> Column:
        def has_twin(item: Column, at: Column) -> Column:
            return value(item).isin(
                value(get(ordered, at - 1)), value(get(ordered, at + 1))
            )

        return F.filter(ordered, has_twin)

    return bind_once(sort_array(items), among)


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a phrase that the text holds more than once.

    Numbers sort much faster than strings. So each phrase is first packed into one number, its hash
    above its position, and only those whose hash recurs are compared as text.
    """

    def phrase(at: Column) -> list[Column]:
        return [words[at + shift] for shift in range(_PHRASE_WORDS)]

    def spelled_out(packed: Column) -> Column:
        at = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(concat_ws(" ", *phrase(at)).alias("phrase"), at.alias("at"))

    starts = numbers(lit(0), size(words) - _PHRASE_WORDS + 1)
    packed = transform(starts, lambda at: shiftleft(xxhash64(*phrase(at)), 32) + at)
    suspects = _filter_duplicates_by(packed, lambda number: shiftright(number, 32))
    repeats = _filter_duplicates_by(
        transform(suspects, spelled_out), lambda one: one["phrase"]
    )
    covered = transform(repeats["at"], lambda at: sequence(at, at + _PHRASE_WORDS - 1))
    return size(array_distinct(flatten(covered)))


def _build_metrics(text: Column, words: Column) -> dict[str, Column]:
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CLASS}]")
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_dup_lines": bind_once(
            lines, lambda found: size(found) - size(array_distinct(found))
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return {"text": text, "words": words} | {
        name: n.cast("long") for name, n in counts.items()
    }


def _apply_to_metrics(body: Callable[[Metrics], Column]) -> Column:
    """``body`` of a text's measures, each of which is computed only when it is reached."""
    return bind_once(
        split_words(text_or_empty()),
        lambda words: body(_build_metrics(text_or_empty(), words)),
    )


def _metrics_to_struct(measures: Metrics, names: Sequence[str]) -> Column:
    return struct(*(measures[name].alias(name) for name in names))


def _reuse_computed_metrics(
    measures: Metrics, taken: Column, names: Sequence[str]
) -> Metrics:
    """``measures``, of which those that are ``taken`` already are only looked up."""
    return {**measures, **{name: taken[name] for name in names}}


@dataclass(frozen=True)
class Rule:
    """A reason to reject a document, as a condition on its measures.

    These are the ``BASE_MEASURES``, ``n_capitals`` and ``n_lines``. A rule can also take a measure
    of its own from ``text`` or ``words``.
    """

    name: str
    rejects: Callable[[Metrics], Column]


BASE_RULES = (
    Rule("too_short", lambda m: m["n_words"] < 50),
    Rule("repeated_phrases", lambda m: 2 * m["n_repeat_words"] > m["n_words"]),
)
RULES = (
    *BASE_RULES,
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("many_symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("mostly_capitals", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    Rule(
        "word_length",
        lambda m: ~m["word_chars"].between(2 * m["n_words"], 15 * m["n_words"]),
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """What a rule did on a sample: the share that it rejected, and the seconds that it added."""

    rule: Rule
    selectivity: float
    seconds: float


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    known: Sequence[str] = ("n_words",),
) -> list[RuleProfile]:
    """Run each rule alone over a random sample of about ``sample_rows`` documents.

    The ``known`` measures are taken for every document anyway, so no rule is charged for them.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))
    texts = docs.select("text").sample(share, seed=0).hint("rebalance")
    sample = materialize(
        texts.withColumn(
            "taken", _apply_to_metrics(lambda m: _metrics_to_struct(m, known))
        )
    )

    def timed(rejects: Callable[[Metrics], Column]) -> tuple[float, float]:
        rejected = _apply_to_metrics(
            lambda m: rejects(_reuse_computed_metrics(m, col("taken"), known))
        )
        rate = sample.agg(avg(rejected.cast("int")))
        started = perf_counter()
        return rate.first()[0] or 0.0, perf_counter() - started

    # All rules share the reading and splitting. Its first run also pays for compiling.
    shared = min(timed(lambda m: m["n_words"] > 0)[1] for _ in range(2))
    profiles = []
    for rule in rules:
        selectivity, seconds = timed(rule.rejects)
        profiles.append(
            RuleProfile(rule, selectivity, max(seconds - shared, _MIN_TIMING_SECONDS))
        )
    release(sample)
    return profiles


def order_rules(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """The rules by falling rejection per cost; among equals the cheaper one comes first."""
    ranked = sorted(
        profiles, key=lambda one: (-one.selectivity / one.seconds, one.seconds)
    )
    return [profile.rule for profile in ranked]


def any_rule_rejects(rules: Sequence[Rule], measures: Metrics) -> Column:
    """Whether one of the rules rejects. They are tried in order, up to the first that does."""
    verdicts = (rule.rejects(measures).eqNullSafe(True) for rule in rules)
    return reduce(or_, verdicts, lit(False))


def keep_passing(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """The rows that ``assess`` marks as kept, with all their columns and without a shuffle."""
    cascade = order_rules(profile_rules(docs, rules, sample_rows))
    return docs.filter(
        ~_apply_to_metrics(lambda measures: any_rule_rejects(cascade, measures))
    )


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Per row: ``doc_id``, the base measures of its text, and whether the cascade has it ``kept``.

    Words lie between ASCII white space, and lines count if they have a word. The base measures are
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (equal to an earlier line) and
    ``n_repeat_words`` (inside a three-word phrase that comes twice). Any other measure is taken
    only for the documents that reach its rule.

    A null text is empty, and all its measures are 0; a text of any length is measured whole. A
    measure that is exactly at a rule's limit passes. Null ids and repeated rows are judged like any
    others, further columns are ignored, and an empty table gives an empty one.
    """
    cascade = order_rules(profile_rules(docs, rules, sample_rows, BASE_METRICS))

    def judged(measures: Metrics) -> Column:
        def with_verdict(taken: Column) -> Column:
            rejected = any_rule_rejects(
                cascade, _reuse_computed_metrics(measures, taken, BASE_METRICS)
            )
            return taken.withField("kept", ~rejected)

        return bind_once(_metrics_to_struct(measures, BASE_METRICS), with_verdict)

    return docs.select("doc_id", inline(array(_apply_to_metrics(judged))))
