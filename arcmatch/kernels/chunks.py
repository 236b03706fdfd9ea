"""Coalesce a stream of columnar batches into chunks of a target size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np


def concat_into_chunks(
    batches: Iterable[Sequence], min_rows: int = 50_000
) -> Iterator[list[np.ndarray]]:
    """Concatenate batches of the same NumPy or Arrow columns until they reach ``min_rows`` rows."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch[0])
        if num_rows >= min_rows:
            yield [np.concatenate(column) for column in zip(*buffer, strict=True)]
            buffer, num_rows = [], 0
    if num_rows:
        yield [np.concatenate(column) for column in zip(*buffer, strict=True)]
