"""URL allowlists and blocklists, matched on hashed host and path expressions.

A rule matches a URL if and only if it equals one of the URL's host suffixes followed by one of its
path prefixes. A list of any size can therefore be applied with an equi-join instead of testing
each rule.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
    unhex,
)

from claimgraph.llm.documents import unpack_rows
from claimgraph.operators.joins import probe_join, skew_join
from claimgraph.scratch import materialize, materialize_measured

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def _fold(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _count_host_labels() -> Column:
    return size(split("host", r"\."))


def _hashed(df: DataFrame, host: Column, path: Column, prefix_bytes: int) -> DataFrame:
    # "#" is a safe delimiter because neither the host nor the path of a URL can contain it.
    df = df.withColumn("digest", unhex(sha2(concat_ws("#", host, path), 256)))
    return df.withColumn("prefix", substring("digest", 1, prefix_bytes))


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> tuple[DataFrame, dict]:
    """Return the hashed rules, along with their distinct host label counts and path lengths."""
    normalized = rules.filter(col("host") != "").select(
        _fold(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    grouped = normalized.filter(col("verdict").isin(*VERDICTS)).groupBy("host", "path")
    deduplicated = grouped.agg(F.max("verdict").alias("verdict"))
    return materialize_measured(
        _hashed(deduplicated, col("host"), col("path"), prefix_bytes),
        labels=collect_set(_count_host_labels()),
        chars=collect_set(F.length("path")),
    )


def _hash_url_expressions(
    urls: DataFrame, rule_lengths: dict, prefix_bytes: int
) -> DataFrame:
    """Explode each ``host`` and ``path`` into hashed expressions that could match a rule."""

    def explode_lengths(name: str, max_length: Column) -> Column:
        lengths = lit(sorted(rule_lengths[name])).cast("array<int>")
        return explode(F.filter(lengths, lambda length: length <= max_length)).alias(
            name
        )

    df = urls.select("host", "path", explode_lengths("labels", _count_host_labels()))
    df = df.select("*", explode_lengths("chars", F.length("path")))
    host_suffix = expr("substring_index(host, '.', -labels)")
    return _hashed(df, host_suffix, left("path", "chars"), prefix_bytes).drop(
        "labels", "chars"
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns to ``pages`` based on ``url``.

    The host follows the first ``://`` and has A-Z lowercased; the path runs from there to ``?`` or
    ``#``. ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains when its path is a prefix of the URL's. The longest rule takes precedence, with ties
    broken by the longer host and then in favour of ``block``. If no rule matches, ``rule`` is null
    and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. A rule with a null path matches
    all paths, and one without a host or a valid verdict is ignored. All rows are preserved,
    including duplicates, and existing columns with the four output names are overwritten. URLs and
    rules may have any length, and either table may be empty.

    Expressions are prefiltered on the first ``prefix_bytes`` of the rules' SHA-256 digests. These
    prefixes can be broadcast even when the rules are far too large to, and few expressions pass
    the filter.
    """
    url = coalesce("url", lit(""))
    urls = pages.select(
        struct("*").alias("row"),
        _fold(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    index, rule_lengths = _build_rule_index(rules, prefix_bytes)
    prefixes = materialize(index.select("prefix").distinct())
    expressions = _hash_url_expressions(urls, rule_lengths, prefix_bytes)
    candidates = probe_join(expressions, prefixes, ["prefix"], "left_semi")
    ranked_rules = index.selectExpr(
        "digest",
        "struct(length(host || path), length(host), host || path AS rule, verdict) AS fit",
    )
    matches = probe_join(candidates, ranked_rules, ["digest"], sized_like=index)
    best_matches = matches.groupBy("host", "path").agg(F.max("fit").alias("fit"))
    return unpack_rows(
        skew_join(urls, best_matches, ["host", "path"], "left"),
        host=col("host"),
        path=col("path"),
        rule=col("fit.rule"),
        verdict=coalesce("fit.verdict", lit(default)),
    )
