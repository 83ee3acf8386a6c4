"""Standard and min-max scaling of numeric columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from siftwell.functions.columns import (
    resolve_numeric_columns,
    double_sql,
    number_sql,
    replace_columns,
    require_choice,
)
from siftwell.operators.statistics import fit_moments

METHODS = ("standard", "minmax")


@dataclass(frozen=True)
class Scaler:
    """A fitted offset and scale per column. Constant columns have neither and are scaled to null."""

    scales: dict[str, Sequence[float | None]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        method: str = "standard",
    ) -> Self:
        """Fit the mean and sample standard deviation (``standard``) or the minimum and range (``minmax``)."""
        require_choice("scaling method", method, METHODS)
        columns = resolve_numeric_columns(df, columns)
        params = {
            name: (
                [row.mean, row.std]
                if method == "standard"
                else [row.min_value, row.max_value - row.min_value]
            )
            for name, row in fit_moments(df, columns).items()
        }
        return cls(
            {
                name: (
                    params[name] if name in params and params[name][1] else [None, None]
                )
                for name in columns
            }
        )

    def scaled_sql(self, name: str, value: str) -> str:
        """Return SQL that scales the expression ``value`` using the parameters fitted for column ``name``."""
        offset_sql, scale_sql = map(double_sql, self.scales[name])
        return f"({value} - {offset_sql}) / {scale_sql}"

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values. Missing values become null."""
        return replace_columns(
            df, {name: self.scaled_sql(name, number_sql(name)) for name in self.scales}
        )


def scale(
    df: DataFrame, columns: Sequence[str] | None = None, method: str = "standard"
) -> DataFrame:
    """Fit and apply a scaler to the given columns (default: all numeric columns)."""
    return Scaler.fit(df, columns, method).transform(df)
