"""The panel descriptor: which columns identify a series and which column orders it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Window, WindowSpec


@dataclass(frozen=True)
class Panel:
    """Long-form panel: one row per (keys, time).

    ``keys`` name the series, ``time`` orders rows within a series. Lags and rolling frames count
    rows, so ``(keys, time)`` must be unique; densify sparse panels first when calendar lags are meant.
    """

    keys: tuple[str, ...]
    time: str

    @staticmethod
    def of(keys: str | tuple[str, ...] | list[str], time: str) -> "Panel":
        if isinstance(keys, str):
            keys = (keys,)
        return Panel(tuple(keys), time)

    @property
    def ordered(self) -> WindowSpec:
        """Per-series window in time order."""
        return Window.partitionBy(*self.keys).orderBy(self.time)

    @property
    def group(self) -> WindowSpec:
        """Unordered per-series window."""
        return Window.partitionBy(*self.keys)

    def rows(self, start: int, end: int) -> WindowSpec:
        """Row frame relative to the current row, such as ``rows(-6, -4)`` for lags 4 to 6."""
        return self.ordered.rowsBetween(start, end)
