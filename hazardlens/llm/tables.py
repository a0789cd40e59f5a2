"""Streams of row groups inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Groups of rows with equal integer ``keys`` from a task's rows sorted by them.

    Only one group and one batch are held at a time.
    """
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        begin = 0
        if waiting and tuple(values[:, 0]) != last:
            yield pa.Table.from_batches(waiting)
            waiting = []
        for cut in cuts:
            yield pa.Table.from_batches([*waiting, batch.slice(begin, cut - begin)])
            waiting, begin = [], cut
        waiting.append(batch.slice(begin))
        last = tuple(values[:, -1])
    if waiting:
        yield pa.Table.from_batches(waiting)
