"""Cell layouts: the read levels of a cell type and which levels make each page.

A layout replaces a per-cell-type processor class: the same job code runs
over TLC (7 levels, 3 pages) and QLC (16 levels, 4 pages) by reading the
level list and the page formulas from the layout.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    cell_type: str
    levels: tuple[str, ...]
    # Page name -> levels summed into it; ``None`` means the page has no
    # formula and its count is NULL.
    pages: tuple[tuple[str, tuple[str, ...] | None], ...]
    # Offset ladder: shiftX = 3 * shiftIndex + base[X].
    bases: tuple[int, ...]
    shift_indexes: tuple[int, ...] = tuple(range(-7, 8))
    segments: tuple[int, ...] = (0, 1, 2, 3)
    units_per_file: int = 448
    strings_per_wl: int = 4

    @property
    def key_columns(self) -> tuple[str, ...]:
        return ("Unit", "seg", "shiftIndex")

    def shift(self, level: str) -> str:
        return f"shift{level}"

    def fbc(self, level: str) -> str:
        return f"fbc{level}"

    @property
    def shift_columns(self) -> tuple[str, ...]:
        return tuple(self.shift(x) for x in self.levels)

    @property
    def fbc_columns(self) -> tuple[str, ...]:
        return tuple(self.fbc(x) for x in self.levels)

    @property
    def required_columns(self) -> tuple[str, ...]:
        """The header a sweep file of this layout must carry, in layout order."""
        return self.key_columns + self.shift_columns + self.fbc_columns

    @property
    def page_names(self) -> tuple[str, ...]:
        return tuple(p for p, _ in self.pages)


# TLC: seven read levels A..G; offset bases and page formulas of the TLC sweep.
TLC = Layout(
    cell_type="TLC",
    levels=("A", "B", "C", "D", "E", "F", "G"),
    pages=(
        ("Lower", ("D",)),
        ("Middle", ("A", "C", "F")),
        ("Upper", ("B", "E", "G")),
    ),
    bases=(-8, -4, -4, 1, -3, -2, -1),
)

# QLC: sixteen read levels S0..S15.  The source gives formulas for three
# pages only; Top has none (its count is NULL) and S0, S7 enter no page.
QLC = Layout(
    cell_type="QLC",
    levels=tuple(f"S{i}" for i in range(16)),
    pages=(
        ("Lower", ("S1", "S4", "S5")),
        ("Middle", ("S2", "S3", "S8", "S10", "S14", "S15")),
        ("Upper", ("S6", "S9", "S11", "S12", "S13")),
        ("Top", None),
    ),
    bases=(-9, -8, -7, -6, -5, -5, -4, -3, -3, -2, -2, -1, -1, 0, 1, 2),
    units_per_file=256,
)

LAYOUTS = {"TLC": TLC, "QLC": QLC}
