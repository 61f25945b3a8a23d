"""Distributed LLM inference, with one model call per distinct prompt."""

from __future__ import annotations

import json
import logging
import time
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, sha2

from claimgraph.operators.joins import skew_join, repartition_for_fanout
from claimgraph.operators.ranking import keep_first_per_key
from claimgraph.scratch import materialize_measured

log = logging.getLogger(__name__)

# Any picklable callable that maps a prompt to a reply.
Model = Callable[[str], str]


def create_chat_client(
    base_url: str, model_name: str, timeout: float = 120, max_attempts: int = 3
) -> Model:
    """The model ``name`` on a server with the usual ``/v1/chat/completions`` interface."""

    def complete(prompt: str) -> str:
        body = {
            "model": model_name,
            "temperature": 0,
            "messages": [{"role": "user", "content": prompt}],
        }
        request = urllib.request.Request(
            f"{base_url.rstrip('/')}/v1/chat/completions",
            json.dumps(body).encode(),
            {"Content-Type": "application/json"},
        )
        for attempt in range(1, max_attempts + 1):
            try:
                with urllib.request.urlopen(request, timeout=timeout) as response:
                    return json.load(response)["choices"][0]["message"]["content"]
            except OSError:
                if attempt == max_attempts:
                    raise
                time.sleep(attempt)

    return complete


def with_model_replies(
    df: DataFrame, prompt: Column, model: Model, calls_per_task: int = 4
) -> DataFrame:
    """Add a ``reply`` column with the model's response to ``prompt``, or null if the call failed.

    Calls are slow and non-deterministic, so replies are materialized eagerly and downstream stages
    never call the model again. Raises ``RuntimeError`` if every call fails.
    """

    def call_model(text: str) -> tuple[str | None, str | None]:
        try:
            return model(text), None
        except Exception as error:
            return None, repr(error)

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            for batch in batches:
                replies = pd.DataFrame(
                    pool.map(call_model, batch["prompt"]), columns=["reply", "error"]
                )
                yield replies.assign(digest=batch["digest"])

    keyed = df.withColumn("prompt", prompt).withColumn("digest", sha2("prompt", 256))
    prompts = keep_first_per_key(
        keyed.select("digest", "prompt"), ["digest"], ["digest"]
    )
    replies, metrics = materialize_measured(
        repartition_for_fanout(prompts, "digest").mapInPandas(
            process_batches, "digest string, reply string, error string"
        ),
        made=count("*"),
        failed=count("error"),
        error=F.max("error"),
    )
    if metrics["failed"]:
        message = (
            "{failed} of {made} model calls failed, for example with {error}".format(
                **metrics
            )
        )
        if metrics["failed"] == metrics["made"]:
            raise RuntimeError(message)
        log.warning(message)
    return skew_join(keyed, replies, ["digest"], "left").select(*df.columns, "reply")
