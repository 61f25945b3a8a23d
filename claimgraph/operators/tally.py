"""Row counts collected as observed metrics while a job runs, avoiding an extra pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count_if, lit

from claimgraph.jvm import is_observation_pruned


class StageCounters:
    """Row counters attached to several stages of one plan, read after its output is written.

    Use them for reporting only: a retried stage may count some rows twice.
    """

    def __init__(self) -> None:
        self._stages: list[tuple[Observation, DataFrame, list[Column]]] = []

    def count(self, df: DataFrame, **conditions: Column | bool) -> DataFrame:
        """Return ``df`` with an observation that counts the rows matching each condition."""
        counters = [
            count_if(lit(condition)).alias(name)
            for name, condition in conditions.items()
        ]
        observation = Observation()
        self._stages.append((observation, df, counters))
        return df.observe(observation, *counters)

    def result(self) -> dict[str, int]:
        """Return all counts, keyed by name."""
        counts = {}
        for observation, df, counters in self._stages:
            # Spark prunes a stage that yields no rows from the plan, along with its counters.
            is_pruned = is_observation_pruned(observation)
            counts.update(
                df.agg(*counters).first().asDict() if is_pruned else observation.get
            )
        return counts
