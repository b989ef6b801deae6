"""Bitmaps of the filter positions that two or more rows hit.

Tasks send the positions that they saw, and the bitmaps are put together page by
page, each in one place. Their size is fixed beforehand, whatever the rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SEGMENT_BITS = 1 << 15
SEGMENTS = 16  # of a page
PAGE_BITS = SEGMENT_BITS * SEGMENTS
HIT_SCHEMA = "page long, hit binary, again binary"


def page_hits(positions: np.ndarray) -> pa.RecordBatch:
    """By page: the positions hit, and those hit more than once."""
    positions = np.sort(positions)
    new = np.append(True, positions[1:] != positions[:-1])[: len(positions)]
    hit = positions[new]
    times = np.diff(np.append(np.flatnonzero(new), len(positions)))
    pages, first = np.unique(hit // PAGE_BITS, return_index=True)
    last = np.append(first[1:], len(hit))
    local = (hit % PAGE_BITS).astype(np.uint32)
    return pa.RecordBatch.from_pydict({
        "page": pa.array(pages, pa.int64()),
        "hit": pa.array([local[a:b].tobytes() for a, b in zip(first, last)], pa.binary()),
        "again": pa.array([local[a:b][times[a:b] > 1].tobytes() for a, b in zip(first, last)], pa.binary())})


def hit_positions(batches):
    """Page hits of rows whose first column is a position."""
    for batch in batches:
        yield page_hits(batch.column(0).to_numpy())


def _merged(batches):
    """One bitmap a segment; memory depends on the filter's size only."""
    once: dict[int, np.ndarray] = {}
    twice: dict[int, np.ndarray] = {}
    for batch in batches:
        for page, hit, again in zip(*(c.to_pylist() for c in batch.columns)):
            now = np.zeros(PAGE_BITS, bool)
            now[np.frombuffer(hit, np.uint32)] = True
            now = np.packbits(now, bitorder="little")
            before = once.setdefault(page, np.zeros_like(now))
            repeated = twice.setdefault(page, np.zeros_like(now))
            repeated |= before & now
            before |= now
            more = np.frombuffer(again, np.uint32)
            np.bitwise_or.at(repeated, more >> 3, np.left_shift(1, more & 7).astype(np.uint8))
    for page, repeated in twice.items():
        bits = repeated.reshape(SEGMENTS, SEGMENT_BITS // 8)
        keep = np.flatnonzero(bits.any(axis=1))
        yield pa.RecordBatch.from_pydict({"segment": pa.array(page * SEGMENTS + keep, pa.int64()),
                                          "bits": pa.array([bits[k].tobytes() for k in keep], pa.binary())})


def repeated_positions(hits: DataFrame) -> DataFrame:
    """Bitmaps (``segment``, ``bits``) of the positions that two or more rows hold."""
    return hits.repartition("page").mapInArrow(_merged, "segment long, bits binary")
