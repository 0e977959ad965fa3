"""Streaming over sorted partitions, only complete keys at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Regroup the Arrow batches of a partition sorted by ``keys`` so that no
    key spans two frames.  With each frame come the positions where its groups
    start, and its length as the last one.  Only the last, possibly unfinished
    group of a batch is held back, so memory is bounded by a batch and the
    largest group."""
    held: pd.DataFrame | None = None
    for batch in batches:
        if not len(batch):
            continue
        frame = batch if held is None else pd.concat([held, batch], ignore_index=True)
        changed = np.zeros(len(frame), dtype=bool)
        for key in keys:
            values = frame[key].to_numpy()
            changed[1:] |= values[1:] != values[:-1]
        starts = np.concatenate([[0], np.flatnonzero(changed)])
        held = frame.iloc[starts[-1] :]
        if len(starts) > 1:
            yield frame.iloc[: starts[-1]], starts
    if held is not None:
        yield held, np.array([0, len(held)])
