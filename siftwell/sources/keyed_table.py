"""A merge-on-read Parquet table that supports upserts by key.

Merges append the batch, and reads select the latest version of each key. Merge cost therefore scales with batch size
rather than table size, and out-of-order, replayed or interrupted batches do not change the result.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftwell.functions.columns import quoted
from siftwell.sources import files
from siftwell.sources.tables import write_table

# Estimated cost of opening a file, in bytes, so that many small batches also trigger compaction.
_BYTES_PER_FILE = 2**17


def get_latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    version: Sequence[str],
    sticky: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key, ordered by the ``version`` columns with nulls treated as oldest.

    ``sticky`` columns instead take their maximum non-null value across all rows of the key. Uses an aggregate rather
    than a window so that hot keys are partially aggregated before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in (*key, *sticky)]
    latest = F.max_by(
        F.struct(*map(quoted, value_columns)), F.struct(*map(quoted, version))
    )
    return (
        df.groupBy(*map(quoted, key))
        .agg(
            latest.alias("_newest"),
            *(F.max(quoted(name)).alias(name) for name in sticky),
        )
        .select("*", "_newest.*")
        .select(*map(quoted, df.columns))
    )


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table at ``path``, deduplicated on read by :func:`get_latest_per_key`.

    Once the appended changes cost more to read than the base, both are compacted into a new generation's base. This
    keeps read cost within a small multiple of the table size. The previous generation is retained for active readers.
    Older generations are deleted if this process wrote them; :meth:`unused_folders` lists the rest.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    version: Sequence[str]
    sticky: Sequence[str] = ()
    min_bytes_to_compact: int = 64 * 2**20

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        folders = [
            folder
            for folder in self._folders(self._generation())
            if files.exists(self.spark, folder)
        ]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(self.schema).parquet(*folders)
        return get_latest_per_key(df, self.key, self.version, self.sticky)

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch. Columns missing from the batch are set to null."""
        missing_columns = dict.fromkeys(
            set(self.schema.names) - set(batch_df.columns), F.lit(None)
        )
        generation = self._generation()
        base_dir, changes_dir = self._folders(generation)
        files.create_dir(self.spark, changes_dir)
        batch_df.withColumns(missing_columns).to(self.schema.toNullable()).write.mode(
            "append"
        ).parquet(changes_dir)
        if self._cost_of_reading(changes_dir) > max(
            self._cost_of_reading(base_dir), self.min_bytes_to_compact
        ):
            write_table(
                self.read(),
                files.create_dir(self.spark, self._folders(generation + 1)[0]),
            )
            for folder in self.unused_folders():
                files.remove_dir_if_owned(self.spark, folder)

    def unused_folders(self) -> list[str]:
        """Return the directories eligible for cleanup: those of all but the latest two generations."""
        oldest_retained = self._generation() - 1
        matches = (
            re.fullmatch(r"(?:base|changes)-(\d+)", name)
            for name in files.list_dir(self.spark, self.path)
        )
        return [
            f"{self.path}/{match[0]}"
            for match in matches
            if match and int(match[1]) < oldest_retained
        ]

    def _folders(self, generation: int) -> tuple[str, str]:
        return (
            f"{self.path}/base-{generation:06d}",
            f"{self.path}/changes-{generation:06d}",
        )

    def _generation(self) -> int:
        """Return the latest generation with a committed base. Generation 0 contains only changes."""
        for name in reversed(files.list_dir(self.spark, self.path)):
            if name.startswith("base-") and files.exists(
                self.spark, f"{self.path}/{name}/_SUCCESS"
            ):
                return int(name.removeprefix("base-"))
        return 0

    def _cost_of_reading(self, folder: str) -> int:
        n_bytes, n_files = files.get_disk_usage(self.spark, folder)
        return n_bytes + n_files * _BYTES_PER_FILE
