"""Helpers for applying SQL expressions, and safe arithmetic that yields null instead of an error, NaN or infinity."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INFINITY = "double('inf')"

# Maps column names to SQL expressions that reference only input columns and columns from earlier layers.
Layer = Mapping[str, str]


def to_named_columns(**exprs: str) -> list[Column]:
    """Convert each SQL expression to a column aliased to its keyword."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in exprs.items()]


def derive(df: DataFrame, **exprs: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    columns = {name: f"`{name}`" for name in df.columns}
    columns |= {name: f"{expr} AS `{name}`" for name, expr in exprs.items()}
    return df.selectExpr(*columns.values())


def derive_once(df: DataFrame, **exprs: str) -> DataFrame:
    """Add expensive columns without letting downstream filters re-evaluate them.

    Predicate pushdown inlines a column's expression at every reference in the filter, and each copy is evaluated.
    Spark cannot push a filter on generated columns below their generator, so a single-row generator blocks this.
    """
    return df.selectExpr(
        "*",
        f"inline(array(struct({comma_separated(exprs.values())}))) AS ({comma_separated(exprs)})",
    )


def select_layered(
    df: DataFrame, layers: Sequence[Layer], columns: Sequence[str]
) -> DataFrame:
    """Apply `layers` in order and select `columns`, pruning expressions they do not depend on."""
    if not layers:
        return df.selectExpr(*columns)
    *earlier_layers, last_layer = layers
    if last_layer.keys().isdisjoint(columns):
        return select_layered(df, earlier_layers, columns)
    referenced_names = set(
        re.findall(r"\w+", " ".join(last_layer.get(name, name) for name in columns))
    )
    available_columns = dict.fromkeys(
        [*df.columns, *(name for layer in earlier_layers for name in layer)]
    )
    input_df = select_layered(
        df,
        earlier_layers,
        [name for name in available_columns if name in referenced_names],
    )
    return input_df.selectExpr(
        *(
            f"{last_layer[name]} AS {name}" if name in last_layer else name
            for name in columns
        )
    )


def comma_separated(exprs: Iterable[object]) -> str:
    return ", ".join(map(str, exprs))


def is_finite(value: str) -> str:
    """Test whether `value` is finite. NaN gives false because Spark orders it above infinity; null gives null."""
    return f"(abs({value}) < {INFINITY})"


def finite_or_null(value: str) -> str:
    """Convert `value` to a double, or to null if it is not finite.

    Modulo infinity preserves finite numbers and turns infinities into NaN. Unlike a conditional, it references
    `value` only once, which keeps the generated code of wide projections small enough for the JIT compiler.
    """
    return f"nanvl(({value}) % {INFINITY}, null)"


def relative_change(value: str, base: str) -> str:
    """Compute the relative change from `base` to `value`; null if the base is null or 0."""
    return f"(try_divide({value}, {base}) - 1)"


def sigmoid(score: str) -> str:
    return f"(1 / (1 + exp(-({score}))))"


def sample_stddev(value: str) -> str:
    """Build a sample standard deviation aggregate that is exactly 0 when all values are equal.

    Merging partial aggregates would otherwise leave floating-point error where the true deviation is 0.
    """
    return f"if(count({value}) > 1 AND min({value}) = max({value}), 0D, stddev_samp({value}))"
