"""Running the sweep job over a mixed tree of TLC and QLC files.

Files are classified once from the file index; each layout's job runs over
its own line table, and the results are stacked by column name with the cell
type.  One reject table covers both kinds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flashframe.sweep.files import DEFAULT_ROUTES, accepted_files, classify_files, reject_report
from flashframe.sweep.job import OUTPUT_COLUMNS, sweep_job
from flashframe.sweep.layout import Layout

ROUTED_COLUMNS = ("cell_type",) + OUTPUT_COLUMNS


def route_by_cell_type(
    raw_files: DataFrame,
    lines_by_type: Mapping[str, DataFrame],
    block_map: DataFrame,
    routes: Sequence[tuple[str, Layout]] = DEFAULT_ROUTES,
) -> tuple[DataFrame, DataFrame]:
    """(result, rejects) for every routed cell type with a line table.

    ``lines_by_type`` maps a cell type ('TLC', 'QLC') to its line table.
    """
    classified = classify_files(raw_files, routes)
    accepted = accepted_files(classified, block_map)
    parts = []
    for _, layout in routes:
        lines = lines_by_type.get(layout.cell_type)
        if lines is None:
            continue
        part = sweep_job(lines, accepted, layout).withColumn("cell_type", F.lit(layout.cell_type))
        parts.append(part.select(*ROUTED_COLUMNS))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result, reject_report(classified)
