"""Collect rows with equal keys into lists without a stateful streaming aggregation."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

_MAX_BUFFERED_BATCHES = 50
_BUNDLE_ROWS = 1024


def bundle_rows(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], time: str, value: str
) -> Iterator[pa.RecordBatch]:
    """Group rows by numeric ``keys`` and collect ``value`` into lists with their latest ``time``.

    List length is bounded, so a key may produce several rows. Each value is in exactly one list.
    """
    for buffered_batches in itertools.batched(
        filter(len, batches), _MAX_BUFFERED_BATCHES
    ):
        rows = pa.concat_batches(buffered_batches).sort_by(
            [(name, "ascending") for name in (*keys, time)]
        )
        is_bundle_start = np.arange(len(rows)) % _BUNDLE_ROWS == 0
        for key in keys:
            is_bundle_start[1:] |= np.diff(rows[key]) != 0
        offsets = np.append(np.flatnonzero(is_bundle_start), len(rows)).astype(np.int32)
        latest_rows = rows.select([*keys, time]).take(offsets[1:] - 1)
        yield latest_rows.append_column(
            value, pa.ListArray.from_arrays(offsets, rows[value])
        )
