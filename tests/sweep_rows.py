"""Building small sweep inputs for tests: a file index and TLC lines."""

from __future__ import annotations

import random

from flashframe.sweep.layout import TLC

TLC_HEADER = ",".join(TLC.required_columns)
INDEX_SCHEMA = "file_id bigint, path string, header string, n_bytes bigint, modified_at timestamp_ntz, tester string"
LINE_SCHEMA = ", ".join(f"{c} bigint" for c in ("file_id",) + TLC.required_columns)

# The worked unit: per level, the chosen shift index and the counts of seg 0..3 there.
WORKED = {
    "A": (3, (44, 2, 3, 24)),
    "B": (1, (2, 6, 9, 9)),
    "C": (1, (65, 798, 8, 58)),
    "D": (0, (8, 7, 11, 7)),
    "E": (1, (2, 3, 23, 2)),
    "F": (1, (56, 6, 56, 6)),
    "G": (0, (0, 6, 2, 6)),
}


def unit_lines(file_id: int, unit: int, seed: int = 7, counts=WORKED):
    """60 lines of one unit: offsets from the ladder; the worked counts at the
    chosen indexes, anything elsewhere."""
    rnd = random.Random(seed)
    rows = []
    for seg in TLC.segments:
        for si in TLC.shift_indexes:
            shifts = [3 * si + b for b in TLC.bases]
            fbcs = []
            for x in TLC.levels:
                chosen, segs = counts[x]
                fbcs.append(segs[seg] if si == chosen else rnd.randint(10, 10000))
            rows.append((file_id, unit, seg, si, *shifts, *fbcs))
    return rows


def index_row(file_id: int, path: str, header: str | None = TLC_HEADER):
    import datetime as dt

    return (file_id, path, header, 0 if header is None else 1000, dt.datetime(2026, 1, 5), None)
