"""SQL window expressions over daily time series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from candlemill.functions.formulas import relative_change, comma_separated


@dataclass(frozen=True)
class SeriesWindow:
    """A window partitioned by `keys` and sorted by `order`. Offsets and sizes count rows, regardless of date gaps.

    Each window partition runs in one task, so its size must be bounded. A series with one row per ticker and day
    grows by at most 366 rows a year, regardless of table size. Unbounded groups are handled by
    `operators.ordered`.
    """

    keys: Sequence[str] = ("ticker",)
    order: str = "date"

    @property
    def whole(self) -> str:
        """The OVER clause that applies an aggregate to the entire partition."""
        return f"OVER (PARTITION BY {comma_separated(self.keys)})"

    def position(self) -> str:
        return f"row_number() {self._over()}"

    def lag(self, value: str, offset: int = 1) -> str:
        return f"lag({value}, {offset}) {self._over()}"

    def lead(self, value: str, offset: int = 1) -> str:
        return f"lead({value}, {offset}) {self._over()}"

    def change(self, value: str) -> str:
        """Compute the relative change from the previous row; null on the first row and after a 0."""
        return relative_change(value, self.lag(value))

    def running(self, agg_func: str, value: str) -> str:
        return f"{agg_func}({value}) {self._over('UNBOUNDED')}"

    def fill_forward(self, value: str) -> str:
        return f"last({value}, true) {self._over('UNBOUNDED')}"

    def last_before(self, value: str) -> str:
        """Get the last non-null value before the current row."""
        return f"last({value}, true) {self._over('UNBOUNDED', '1 PRECEDING')}"

    def gathered(self, value: str) -> str:
        """Collect the non-null values of the entire partition into an ordered array."""
        return f"collect_list({value}) {self._over('UNBOUNDED', 'UNBOUNDED FOLLOWING')}"

    def rolling(
        self, agg_func: str, value: str, window_size: int, *, has_nulls: bool = False
    ) -> str:
        """Apply `agg_func` over the last `window_size` rows; null unless the frame is full.

        Set `has_nulls` if `value` is nullable to also require non-null values, at the cost of a count per frame.
        """
        over_clause = self._over(window_size - 1)
        value_count = f"count({value}) {over_clause}" if has_nulls else self.position()
        return f"if({value_count} >= {window_size}, {agg_func}({value}) {over_clause}, null)"

    def _over(
        self, preceding: int | str | None = None, end: str = "CURRENT ROW"
    ) -> str:
        frame = (
            ""
            if preceding is None
            else f" ROWS BETWEEN {preceding} PRECEDING AND {end}"
        )
        return f"OVER (PARTITION BY {comma_separated(self.keys)} ORDER BY {self.order}{frame})"


TICKER_WINDOW = SeriesWindow()
