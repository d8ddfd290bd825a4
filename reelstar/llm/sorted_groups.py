"""Whole groups of rows inside a task, from partitions that are sorted by the group's key.

``applyInPandas`` calls Python once for every group, which costs a millisecond even for two
rows. Where most groups are tiny, a task reads its sorted partition instead and handles many
groups at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Rows of equal keys next to each other in one partition."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def whole_groups(frames: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Frames that end where a group ends, each with the start positions of its groups."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        starts = group_starts(frame, keys)
        last = starts[-1]
        if held and last == 0 and all(held[-1][k].iloc[-1] == frame[k].iloc[0] for k in keys):
            held.append(frame)
            continue
        done = pd.concat([*held, frame.iloc[:last]], ignore_index=True)
        if len(done):
            yield done, group_starts(done, keys)
        held = [frame.iloc[last:]]
    if held:
        done = pd.concat(held, ignore_index=True)
        yield done, group_starts(done, keys)


def group_starts(frame: pd.DataFrame, keys: list[str]) -> np.ndarray:
    new = np.zeros(len(frame), bool)
    new[:1] = True
    for k in keys:
        values = frame[k].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def join_labels(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``size`` positions is linked to through pairs (a, b)."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        np.minimum.at(after, label[a], low)
        np.minimum.at(after, label[b], low)
        after = after[after]
        if (after == label).all():
            return label
        label = after
