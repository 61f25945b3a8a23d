"""Executor-side parsing of a single input split of a CSV file.

A task that starts in the middle of a file cannot know whether it is inside quotes, so it parses its
lines speculatively for both *start states*. Records are numbered from 1 within the split, and the
continuation of a record from an earlier split is numbered 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

EXCERPT_BYTES = 1000
QUOTE_START_STATES = {"if_closed": False, "if_open": True}
SPLIT_KEY = ["path", "modified", "split"]

_FRAGMENT_FIELDS = {"record": pa.binary(), "n_bytes": pa.int64(), "closed": pa.bool_()}
RECORD_ARROW_SCHEMA = pa.schema(
    _FRAGMENT_FIELDS | dict.fromkeys(QUOTE_START_STATES, pa.int64())
)
_FRAGMENT_LIST_TYPE = pa.list_(pa.struct(_FRAGMENT_FIELDS | {"number": pa.int64()}))
_STATE_TYPE = pa.struct(
    {"ends_open": pa.bool_(), "n_records": pa.int64(), "fragments": _FRAGMENT_LIST_TYPE}
)
STATE_ARROW_SCHEMA = pa.schema(dict.fromkeys(QUOTE_START_STATES, _STATE_TYPE))


class _Fragment:
    """Buffers consecutive lines of one record, truncating to an excerpt beyond ``most_bytes``."""

    def __init__(self, number: int, most_bytes: int):
        self.number, self.closed = number, False
        self._lines = []
        self._n_bytes = 0
        self._most_bytes = most_bytes

    def extend(self, lines: pa.Array) -> None:
        was_within_limit = self._n_bytes <= self._most_bytes
        self._n_bytes += lines.total_values_length + len(lines)
        if self._n_bytes <= self._most_bytes:
            self._lines += lines.to_pylist()
        elif was_within_limit:
            excerpt_lines = pc.binary_slice(
                lines[:EXCERPT_BYTES], 0, EXCERPT_BYTES
            ).to_pylist()
            self._lines = [b"\n".join(self._lines + excerpt_lines)[:EXCERPT_BYTES]]

    def row(self, number_col: str) -> dict:
        fields = {"record": b"\n".join(self._lines), "n_bytes": self._n_bytes}
        return fields | {"closed": self.closed, number_col: self.number}


class _RecordSplitter:
    """Groups the lines of a split into records for one assumed start state."""

    def __init__(self, starts_open: bool, most_bytes: int):
        self.n_records, self._most_bytes = 0, most_bytes
        self.lead = self.unfinished = _Fragment(0, most_bytes) if starts_open else None

    def _ends_open(self, opens: np.ndarray, stays_open: np.ndarray) -> np.ndarray:
        """Return whether each line ends inside quotes.

        A line either preserves the quote state, toggles it, or resets it to a fixed value.
        """
        toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
        last_reset_idx = np.maximum.accumulate(
            (opens == stays_open) * np.arange(1, len(opens) + 1)
        )
        return (
            np.append(bool(self.unfinished), opens ^ toggle_parity)[last_reset_idx]
            ^ toggle_parity
        )

    def feed(self, lines: pa.RecordBatch) -> tuple[np.ndarray, list[_Fragment]]:
        """Consume a batch and return per-line record numbers and completed multiline records.

        The number is 0 for any line that is not a complete record by itself.
        """
        opens, stays_open, has_data = (
            lines[name].to_numpy(zero_copy_only=False)
            for name in ("opens", "stays_open", "data")
        )
        ends_open = self._ends_open(opens, stays_open)
        starts_open = np.append(bool(self.unfinished), ends_open[:-1])
        record_numbers = self.n_records + np.cumsum(has_data & ~starts_open)
        self.n_records, completed = int(record_numbers[-1]), []

        start_indices = [0] * bool(self.unfinished) + np.flatnonzero(
            ends_open & ~starts_open
        ).tolist()
        for start, end in zip_longest(
            start_indices, np.flatnonzero(starts_open & ~ends_open) + 1
        ):
            fragment = self.unfinished or _Fragment(
                int(record_numbers[start]), self._most_bytes
            )
            fragment.extend(lines["line"][start:end])
            fragment.closed = end is not None
            self.unfinished = None if fragment.closed else fragment
            if fragment.closed and fragment is not self.lead:
                completed.append(fragment)
        return record_numbers * (has_data & ~starts_open & ~ends_open), completed

    def state(self) -> dict:
        boundary_fragments = [
            fragment.row("number")
            for fragment in {self.lead, self.unfinished}
            if fragment
        ]
        return dict(
            ends_open=bool(self.unfinished),
            n_records=self.n_records,
            fragments=boundary_fragments,
        )


def _group_batches_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            split_ids = batch["split_id"].to_numpy()
            boundaries = [
                0,
                *(np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1),
                len(split_ids),
            ]
            yield from (batch[start:end] for start, end in pairwise(boundaries))

    return (
        split for _, split in groupby(iter_slices(), lambda lines: lines["split_id"][0])
    )


def _with_split_key(lines: pa.RecordBatch, rows: pa.RecordBatch) -> pa.RecordBatch:
    key_batch = lines.select(SPLIT_KEY).take(np.zeros(len(rows), np.int32))
    return pa.record_batch(
        [*key_batch.columns, *rows.columns], [*SPLIT_KEY, *rows.schema.names]
    )


def split_states(
    most_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per split with its end state, record count and boundary fragments."""
    for split in _group_batches_by_split(batches):
        splitters = {
            start_state: _RecordSplitter(is_open, most_bytes)
            for start_state, is_open in QUOTE_START_STATES.items()
        }
        for lines in split:
            for splitter in splitters.values():
                splitter.feed(lines)
        states = {
            start_state: splitter.state() for start_state, splitter in splitters.items()
        }
        yield _with_split_key(
            lines, pa.RecordBatch.from_pylist([states], STATE_ARROW_SCHEMA)
        )


def inner_records(
    most_bytes: int, whole_files: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the records contained in each split, numbered above 0 for each matching start state.

    With ``whole_files``, each split is an entire file, so it starts outside quotes and any
    unterminated final record is also emitted.
    """
    start_states = {"if_closed": False} if whole_files else QUOTE_START_STATES
    for split in _group_batches_by_split(batches):
        splitters = {
            start_state: _RecordSplitter(is_open, most_bytes)
            for start_state, is_open in start_states.items()
        }
        for lines in split:
            record_numbers = dict.fromkeys(
                QUOTE_START_STATES, np.zeros(len(lines), np.int64)
            )
            multiline_rows = []
            for start_state, splitter in splitters.items():
                record_numbers[start_state], completed = splitter.feed(lines)
                multiline_rows += [fragment.row(start_state) for fragment in completed]
            line_sizes = pc.binary_length(lines["line"]).to_numpy().astype(np.int64) + 1
            columns = [
                lines["line"],
                line_sizes,
                np.ones(len(lines), bool),
                *record_numbers.values(),
            ]
            single_line_batch = pa.record_batch(columns, schema=RECORD_ARROW_SCHEMA)
            yield _with_split_key(
                lines, single_line_batch.filter(sum(record_numbers.values()) > 0)
            )
            if multiline_rows:
                yield _with_split_key(
                    lines,
                    pa.RecordBatch.from_pylist(multiline_rows, RECORD_ARROW_SCHEMA),
                )
        if whole_files and (unterminated := splitters["if_closed"].unfinished):
            yield _with_split_key(
                lines,
                pa.RecordBatch.from_pylist(
                    [unterminated.row("if_closed")], RECORD_ARROW_SCHEMA
                ),
            )
