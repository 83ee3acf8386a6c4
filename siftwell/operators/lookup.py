"""Joins between a large DataFrame and a derived lookup table whose size is not known in advance."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.columns import quoted
from siftwell.scratch import checkpoint_with_metrics

MAX_BROADCAST_BYTES = 32 * 2**20


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the ``key`` columns using null-safe equality, keeping only the join keys from ``left``."""
    aliases = {name: f"_right_{position}" for position, name in enumerate(key)}
    condition = " AND ".join(
        f"{quoted(name)} <=> {alias}" for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table with its measured size.

    It is broadcast if small enough. Otherwise it uses a sort-merge join, and adaptive query execution handles skew.
    """

    table: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def measure(cls, df: DataFrame) -> Self:
        """Checkpoint the DataFrame, collecting its row count and estimated size in the same pass."""
        size_expr = F.expr("coalesce(sum(octet_length(to_json(struct(*)))), 0)")
        table, metrics = checkpoint_with_metrics(
            df, n_rows=F.count(F.lit(1)), n_bytes=size_expr
        )
        return cls(table, **metrics)

    @property
    def side(self) -> DataFrame:
        """The table with a broadcast or sort-merge hint, for use as the right side of a join."""
        return (
            F.broadcast(self.table)
            if self.n_bytes <= MAX_BROADCAST_BYTES
            else self.table.hint("merge")
        )
