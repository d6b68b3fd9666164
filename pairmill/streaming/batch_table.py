"""A Parquet table to which each micro-batch appends one partition directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pairmill.sources import files
from pairmill.sources.tables import create_small_dataframe

# Merges rows with the same key into one. Must be safe to reapply to its own output.
Merge = Callable[[DataFrame], DataFrame]

# Minimum number of partitions needed to trigger a compaction.
FOLDERS_PER_COMPACTION = 4


class _BatchRange(NamedTuple):
    """A partition containing the batches from `first` to `last`, inclusive."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"batches={self.first}_{self.last}"

    @classmethod
    def named(cls, name: str) -> _BatchRange:
        return cls(*map(int, name.removeprefix("batches=").split("_")))


class BatchTable:
    """A table with atomic, idempotent appends: each batch is staged, then renamed into place.

    Without `merge`, the table is append-only and any Parquet reader can read it. With `merge`, a
    key may appear in several partitions and its rows are merged on read. The newest partitions are
    compacted once their combined size reaches that of the preceding one. This keeps the partition
    count low, and a row is rewritten only each time the data after it doubles.

    Partitions superseded by a compaction are no longer read. Those written by this instance are
    deleted at the next compaction, giving active readers time to finish. Partitions from earlier
    runs are not deleted.
    """

    def __init__(
        self, path: str, schema: str, merge: Merge | None = None, **options: str
    ) -> None:
        self._path = path
        self._schema = schema
        self._merge = merge
        self._options = options
        self._written: set[_BatchRange] = set()
        self._covered = ExitStack()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the last committed batch."""
        parts = self._parts(spark)
        df = self._read(spark, parts)
        return self._merge(df) if self._merge and len(parts) > 1 else df

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read the rows appended by one batch. Only valid for tables without `merge`."""
        return self._read(spark, [_BatchRange(batch_id, batch_id)])

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch with one row per key, unless a previous attempt already committed it."""
        spark = batch_df.sparkSession
        if any(part.last >= batch_id for part in self._parts(spark)):
            # Consume the replayed batch, or a stateful query would not commit its state.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            self._write(batch_df, _BatchRange(batch_id, batch_id))
        if self._merge:
            self._compact(spark)

    def _folder(self, part: _BatchRange) -> str:
        return f"{self._path}/{part.name}"

    def _parts(self, spark: SparkSession) -> list[_BatchRange]:
        """List the partitions not superseded by a compaction, oldest first."""
        all_parts = map(_BatchRange.named, files.list_subfolders(spark, self._path))
        active_parts = []
        for part in sorted(all_parts, key=lambda part: (part.first, -part.last)):
            if not active_parts or part.first > active_parts[-1].last:
                active_parts.append(part)
        return active_parts

    def _read(self, spark: SparkSession, parts: Sequence[_BatchRange]) -> DataFrame:
        if not parts:
            return create_small_dataframe(spark, [], self._schema)
        return spark.read.schema(self._schema).parquet(*map(self._folder, parts))

    def _write(self, df: DataFrame, part: _BatchRange) -> None:
        staging_path = f"{self._path}-draft"
        output_df = df.select(*StructType.fromDDL(self._schema).names)
        output_df.write.options(**self._options).mode("overwrite").parquet(staging_path)
        files.publish(df.sparkSession, staging_path, self._folder(part))
        self._written.add(part)

    def _compact(self, spark: SparkSession) -> None:
        parts = self._parts(spark)
        sizes = [files.folder_bytes(spark, self._folder(part)) for part in parts]
        start_indices = (
            i for i in range(len(parts)) if sizes[i] <= sum(sizes[i + 1 :])
        )
        to_compact = parts[next(start_indices, len(parts)) :]
        if len(to_compact) < FOLDERS_PER_COMPACTION:
            return
        self._write(
            self._merge(self._read(spark, to_compact)),
            _BatchRange(to_compact[0].first, to_compact[-1].last),
        )
        self._covered.close()
        for part in self._written.intersection(to_compact):
            fs, hadoop_path = files.resolve_hadoop_path(spark, self._folder(part))
            self._covered.callback(fs.delete, hadoop_path, True)
        self._written.difference_update(to_compact)
