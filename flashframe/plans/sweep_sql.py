"""Reference SQL (DuckDB dialect) for the sweep queries, built from the layouts.

Each constant states what the matching query in :mod:`flashframe.plans.sweep`
returns, over the tables registered as views under their names.  They are an
independent formulation (ordered ``first`` aggregates, regular expressions on
paths) used by the tests.
"""

from __future__ import annotations

from flashframe.functions.ids import BLOCKS_PER_CHIP, DEFAULT_SEED, UID_LOW, UID_PARTS, UID_SPAN
from flashframe.sources.tables import FACT_COLUMNS
from flashframe.sweep.files import CONDITION_PATTERN
from flashframe.sweep.layout import QLC, TLC, Layout


def _h32(*parts: str) -> str:
    return f"CAST('0x' || substr(md5(concat_ws(':', {', '.join(parts)})), 1, 8) AS BIGINT)"


def _list(cols) -> str:
    return "[" + ", ".join(f"'{c}'" for c in cols) + "]"


_FILES = f"""
files AS (
  SELECT file_id, path, header,
    CASE WHEN regexp_matches(path, '[^/]*TLC[^/]*/') THEN 'TLC'
         WHEN regexp_matches(path, '[^/]*QLC[^/]*/') THEN 'QLC' END AS cell_type,
    regexp_extract(path, '[^/]*$') AS name
  FROM raw_files
),
cand AS (
  SELECT file_id, path, header, cell_type,
    TRY_CAST(NULLIF(regexp_extract(name, '{CONDITION_PATTERN}', 1), '') AS BIGINT) AS WECyc,
    TRY_CAST(NULLIF(regexp_extract(name, '{CONDITION_PATTERN}', 2), '') AS BIGINT) AS DR,
    list_transform(string_split(regexp_replace(header, '^﻿', ''), ','), lambda x: trim(x)) AS names
  FROM files WHERE cell_type IS NOT NULL AND name LIKE '%.csv'
),
judged AS (
  SELECT *,
    CASE WHEN cell_type = 'TLC'
         THEN list_filter({_list(TLC.required_columns)}, lambda c: NOT list_contains(names, c))
         ELSE list_filter({_list(QLC.required_columns)}, lambda c: NOT list_contains(names, c)) END AS miss
  FROM cand
),
verdict AS (
  SELECT file_id, path, cell_type, WECyc, DR,
    CASE WHEN header IS NULL THEN 'empty'
         WHEN WECyc IS NULL OR DR IS NULL THEN 'bad_name'
         WHEN len(miss) > 0 THEN 'missing_columns' END AS reason,
    miss
  FROM judged
),
accepted AS (
  SELECT v.file_id, v.path, v.cell_type, v.WECyc, v.DR,
    COALESCE(b.block_id, 1 + {_h32(f"'{DEFAULT_SEED}'", "'block'", "v.path")} % {BLOCKS_PER_CHIP}) AS BlockID,
    concat_ws('_', {", ".join(f"CAST({UID_LOW} + {_h32(repr(str(DEFAULT_SEED)), repr(f'uid{i}'), 'v.path')} % {UID_SPAN} AS VARCHAR)" for i in range(UID_PARTS))}) AS uid
  FROM verdict v LEFT JOIN block_map b ON b.wecyc = v.WECyc
  WHERE v.reason IS NULL
)"""

SWEEP_REJECT_REPORT_SQL = f"""
WITH {_FILES}
SELECT file_id, path, cell_type, reason,
  CASE WHEN reason = 'missing_columns' THEN miss ELSE []::VARCHAR[] END AS missing
FROM verdict WHERE reason IS NOT NULL
"""

SWEEP_FILE_CONDITIONS_SQL = f"""
WITH {_FILES}
SELECT file_id, path, cell_type, WECyc, DR, BlockID, uid FROM accepted
"""


def _lines(layout: Layout, table: str, keyed: bool = True) -> str:
    where = "WHERE l.Unit IS NOT NULL AND l.shiftIndex IS NOT NULL" if keyed else ""
    return f"""
lines AS (
  SELECT l.*, a.path FROM {table} l JOIN accepted a ON l.file_id = a.file_id AND a.cell_type = '{layout.cell_type}'
  {where}
)"""


def _merged(layout: Layout) -> str:
    cols = []
    for x in layout.levels:
        s, f = layout.shift(x), layout.fbc(x)
        cols.append(f"COALESCE(SUM({f}), 0) AS {f}")
        cols.append(f"first({s} ORDER BY seg NULLS LAST, {s}) FILTER (WHERE {s} IS NOT NULL) AS {s}")
    return f"""
merged AS (
  SELECT file_id, path, Unit, shiftIndex, {", ".join(cols)}
  FROM lines GROUP BY file_id, path, Unit, shiftIndex
)"""


def _selected(layout: Layout) -> str:
    cols = []
    for x in layout.levels:
        s, f = layout.shift(x), layout.fbc(x)
        cols.append(f"first({f} ORDER BY abs({s}), shiftIndex) FILTER (WHERE {s} IS NOT NULL) AS {f}")
    return f"""
selected AS (
  SELECT file_id, path, Unit, {", ".join(cols)}
  FROM merged GROUP BY file_id, path, Unit
)"""


def _page_expr(layout: Layout, levels) -> str:
    if levels is None:
        return "CAST(NULL AS BIGINT)"
    return " + ".join(layout.fbc(x) for x in levels)


def _pages(layout: Layout) -> str:
    parts = [
        f"SELECT file_id, Unit, '{name}' AS Page, {_page_expr(layout, lv)} AS FBC FROM selected"
        for name, lv in layout.pages
    ]
    return "\npages AS (\n  " + "\n  UNION ALL ".join(parts) + "\n)"


def _job_sql(layout: Layout, table: str) -> str:
    return f"""
WITH {_FILES},{_lines(layout, table)},{_merged(layout)},{_selected(layout)},{_pages(layout)}
SELECT a.path, a.DR, a.WECyc, p.Page, a.BlockID,
  (p.Unit - ((p.Unit % 4) + 4) % 4) // 4 AS WL, ((p.Unit % 4) + 4) % 4 AS String,
  a.uid, p.FBC
FROM pages p JOIN accepted a ON p.file_id = a.file_id
"""


SWEEP_TLC_JOB_SQL = _job_sql(TLC, "tlc_rows")
SWEEP_QLC_JOB_SQL = _job_sql(QLC, "qlc_rows")


def _level_list(layout: Layout) -> str:
    return ", ".join([layout.shift(x) for x in layout.levels] + [layout.fbc(x) for x in layout.levels])


def _nearest(layout: Layout) -> str:
    cols = []
    for x in layout.levels:
        s, f = layout.shift(x), layout.fbc(x)
        cols.append(f"first({s} ORDER BY abs({s}), shiftIndex) FILTER (WHERE {s} IS NOT NULL) AS {s}")
        cols.append(f"first({f} ORDER BY abs({s}), shiftIndex) FILTER (WHERE {s} IS NOT NULL) AS {f}")
    return f"""
nearest AS (
  SELECT file_id, path, Unit, {", ".join(cols)}
  FROM merged GROUP BY file_id, path, Unit
)"""


SWEEP_MERGE_SEGMENTS_SQL = f"""
WITH {_FILES},{_lines(TLC, "tlc_rows")},{_merged(TLC)}
SELECT file_id, path, Unit, shiftIndex, {_level_list(TLC)} FROM merged
"""

SWEEP_NEAREST_ZERO_SQL = f"""
WITH {_FILES},{_lines(TLC, "tlc_rows")},{_merged(TLC)},{_nearest(TLC)}
SELECT file_id, path, Unit, {_level_list(TLC)} FROM nearest
"""

SWEEP_ROUTE_BY_CELL_TYPE_SQL = f"""
SELECT 'TLC' AS cell_type, * FROM ({SWEEP_TLC_JOB_SQL})
UNION ALL
SELECT 'QLC' AS cell_type, * FROM ({SWEEP_QLC_JOB_SQL})
"""


def _rowwise_sql() -> str:
    layout = TLC
    structs = ", ".join(
        f"{{'a': abs({layout.shift(x)}), 'i': {i}, 'level': '{x}', 'shift': {layout.shift(x)}, 'FBC': {layout.fbc(x)}}}"
        for i, x in enumerate(layout.levels)
    )
    return f"""
WITH {_FILES},{_lines(layout, 'tlc_rows')},{_merged(layout)},
picked AS (
  SELECT path, Unit, shiftIndex,
    list_sort(list_filter([{structs}], lambda c: c.shift IS NOT NULL))[1] AS best
  FROM merged
)
SELECT path, Unit, shiftIndex, best.level AS level, best.shift AS shift, best.FBC AS FBC FROM picked
"""


SWEEP_NEAREST_ZERO_ROWWISE_SQL = _rowwise_sql()

SWEEP_PAGES_BY_SEGMENT_SQL = f"""
WITH {_FILES},{_lines(TLC, 'tlc_rows', keyed=False)}
SELECT path, Unit, seg, shiftIndex,
  CASE WHEN seg = 0 THEN 'Lower' WHEN seg = 1 THEN 'Middle' WHEN seg = 2 THEN 'Upper' ELSE 'Top' END AS Page,
  CASE WHEN seg = 0 THEN fbcD WHEN seg = 1 THEN fbcA + fbcC + fbcF WHEN seg = 2 THEN fbcB + fbcE + fbcG
       ELSE 0 END AS FBC
FROM lines
"""

SWEEP_PAGE_AUDIT_SQL = f"""
WITH {_FILES},{_lines(TLC, 'tlc_rows')},{_merged(TLC)},{_selected(TLC)},{_pages(TLC)},
unit_pages AS (SELECT file_id, Unit, CAST(SUM(FBC) AS BIGINT) AS page_total FROM pages GROUP BY file_id, Unit),
levels AS (
  SELECT file_id, path, Unit,
    [{", ".join(TLC.fbc(x) for x in TLC.levels)}] AS v
  FROM selected
)
SELECT l.path, l.Unit,
  CAST(list_sum(list_filter(l.v, lambda c: c IS NOT NULL)) AS BIGINT) AS selected_total,
  u.page_total,
  CAST({len(TLC.levels)} - len(list_filter(l.v, lambda c: c IS NOT NULL)) AS INTEGER) AS n_null_levels,
  ({len(TLC.levels)} - len(list_filter(l.v, lambda c: c IS NOT NULL))) = 0
    AND COALESCE(list_sum(list_filter(l.v, lambda c: c IS NOT NULL)) = u.page_total, false) AS ok
FROM levels l JOIN unit_pages u ON l.file_id = u.file_id AND l.Unit = u.Unit
"""

SWEEP_ADDRESS_GRID_SQL = f"""
WITH job AS ({SWEEP_TLC_JOB_SQL}),
{_FILES[1:]},
grid AS (
  SELECT a.path, w.WL, s.String, p.Page
  FROM accepted a,
    (SELECT CAST(range AS BIGINT) AS WL FROM range(0, {TLC.units_per_file // TLC.strings_per_wl})) w,
    (SELECT CAST(range AS BIGINT) AS String FROM range(0, {TLC.strings_per_wl})) s,
    (SELECT unnest({_list(TLC.page_names)}) AS Page) p
  WHERE a.cell_type = 'TLC'
)
SELECT g.path, g.WL, g.String, g.Page, j.path IS NOT NULL AS present, COALESCE(j.FBC IS NOT NULL, false) AS has_fbc
FROM grid g LEFT JOIN job j ON g.path = j.path AND g.WL = j.WL AND g.String = j.String AND g.Page = j.Page
"""

SWEEP_NAME_FIELDS_SQL = r"""
WITH f AS (SELECT file_id, path, regexp_extract(path, '[^/]*$', 0) AS name FROM raw_files WHERE path LIKE '%.csv')
SELECT file_id, path, split_part(path, '/', 1) AS lot, name,
  split_part(regexp_replace(name, '\.csv$', ''), '_', 1) AS field1,
  split_part(regexp_replace(name, '\.csv$', ''), '_', 2) AS field2
FROM f
"""


def _readings(layout: Layout, table: str) -> str:
    return " UNION ALL ".join(
        f"SELECT a.cell_type, a.WECyc, a.DR, '{x}' AS level, l.{layout.shift(x)} AS shift, l.{layout.fbc(x)} AS fbc "
        f"FROM {table} l JOIN accepted a ON a.file_id = l.file_id AND a.cell_type = '{layout.cell_type}'"
        for x in layout.levels
    )


SWEEP_READ_OFFSETS_SQL = f"""
WITH {_FILES},
r AS ({_readings(TLC, "tlc_rows")} UNION ALL {_readings(QLC, "qlc_rows")}),
m AS (SELECT cell_type, WECyc, DR, level, shift, median(fbc) AS med, count(*) AS n
      FROM r WHERE shift IS NOT NULL AND fbc IS NOT NULL GROUP BY ALL)
SELECT cell_type, WECyc, DR, level, first(shift ORDER BY med, abs(shift), shift) AS best_shift, min(med) AS best_fbc,
  first(med ORDER BY abs(shift), shift) AS default_fbc, CAST(sum(n) AS BIGINT) AS n_readings
FROM m GROUP BY ALL
"""

SWEEP_RETEST_COMPARE_SQL = f"""
WITH {_FILES},{_lines(TLC, "tlc_rows")},{_merged(TLC)},{_selected(TLC)},{_pages(TLC)},
tests AS (SELECT a.*, row_number() OVER g AS nth, first_value(a.file_id) OVER g AS first_id, first_value(a.path) OVER g AS first_path
  FROM accepted a JOIN raw_files r USING (file_id) WHERE a.cell_type = 'TLC'
  WINDOW g AS (PARTITION BY split_part(a.path, '/', 1), a.WECyc, a.DR ORDER BY r.modified_at, file_id)),
retests AS (SELECT * FROM tests, (SELECT unnest({_list(TLC.page_names)}) AS Page) WHERE nth > 1),
units AS (SELECT DISTINCT t.file_id, t.Page, p.Unit FROM retests t JOIN pages p ON p.file_id IN (t.file_id, t.first_id)),
changes AS (SELECT t.file_id, t.Page, n.FBC AS new, o.FBC AS old
  FROM retests t JOIN units u ON u.file_id = t.file_id AND u.Page = t.Page
  LEFT JOIN pages n ON n.file_id = t.file_id AND n.Page = t.Page AND n.Unit = u.Unit
  LEFT JOIN pages o ON o.file_id = t.first_id AND o.Page = t.Page AND o.Unit = u.Unit)
SELECT t.file_id, t.path, t.first_path, t.WECyc, t.DR, t.Page, count(new - old) AS n_both,
  count(*) FILTER ((new IS NULL) <> (old IS NULL)) AS n_one, avg(new - old) AS mean_change, max(abs(new - old)) AS max_change
FROM retests t LEFT JOIN changes c USING (file_id, Page) GROUP BY ALL
"""

SWEEP_READ_WINDOW_SQL = f"""
WITH {_FILES},
l AS (
  SELECT file_id, Unit, shiftIndex AS i, {", ".join(f"CAST(sum(fbc{x}) AS BIGINT) AS {x}" for x in "ABCDEFG")}
  FROM tlc_rows WHERE Unit IS NOT NULL AND shiftIndex IS NOT NULL
    AND file_id IN (SELECT file_id FROM accepted WHERE cell_type = 'TLC')
  GROUP BY ALL),
p AS (
  SELECT file_id, Unit, i, 'Lower' AS Page, D AS n FROM l UNION ALL
  SELECT file_id, Unit, i, 'Middle', A + C + F FROM l UNION ALL
  SELECT file_id, Unit, i, 'Upper', B + E + G FROM l),
best AS (
  SELECT file_id, Unit, Page, arg_min(i, (n, abs(i), i)) AS best_index, min(n) AS best_fbc
  FROM p WHERE n IS NOT NULL GROUP BY ALL),
near AS (SELECT * FROM p JOIN best USING (file_id, Unit, Page) WHERE i = best_index OR n <= 2 * best_fbc),
reached AS (
  SELECT a.file_id, a.Unit, a.Page, a.best_index, a.best_fbc, a.i, count(*) AS between_them
  FROM near a JOIN near b ON a.file_id = b.file_id AND a.Unit = b.Unit AND a.Page = b.Page
    AND b.i BETWEEN least(a.i, a.best_index) AND greatest(a.i, a.best_index)
  GROUP BY ALL)
SELECT file_id, Unit, Page, best_index, best_fbc, min(i) AS first_index, max(i) AS last_index
FROM reached WHERE between_them = abs(i - best_index) + 1 GROUP BY ALL
"""

FBC_SWEEP_IN_FORCE_SQL = f"""
WITH {_FILES},
sweeps AS (
  SELECT a.file_id, a.cell_type, a.WECyc, upper(trim(split_part(a.path, '/', 1))) AS lot, r.modified_at
  FROM accepted a JOIN raw_files r USING (file_id)),
latest AS (
  SELECT f.measured_at, d.uid, f.WECyc, arg_max(s.file_id, (s.modified_at, -s.file_id)) AS file_id
  FROM (SELECT DISTINCT Uid, WECyc, measured_at FROM fbc_facts) f JOIN devices d ON d.uid = f.Uid
    JOIN sweeps s ON s.lot = upper(trim(d.lot)) AND s.cell_type = d.product AND s.WECyc = f.WECyc
      AND s.modified_at <= f.measured_at
  GROUP BY ALL)
SELECT {", ".join(f"f.{c}" for c in FACT_COLUMNS)}, l.file_id AS sweep_file_id, r.modified_at AS sweep_at
FROM fbc_facts f LEFT JOIN latest l ON l.uid = f.Uid AND l.WECyc = f.WECyc AND l.measured_at = f.measured_at
  LEFT JOIN raw_files r ON r.file_id = l.file_id
"""
