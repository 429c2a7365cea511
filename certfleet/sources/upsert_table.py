"""Upserts on plain Parquet, for clusters without a table format that supports ``MERGE``."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certfleet.operators.skew import first_per_group
from certfleet.sources.pruning import build_range_filter
from certfleet.sources.tables import column_names, create_empty_df
from certfleet.sources.workspace import find_paths, remove_owned_folder


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key. Supports one writer at a time.

    Each upsert writes only its own rows to a new segment, so its cost does not grow with the table.
    A segment is an immutable directory named after the range of upsert versions it contains. It is
    committed once Spark writes its ``_SUCCESS`` marker, so an interrupted write has no effect.
    A writer deletes only its own segments, during a compaction after the one that superseded them.

    Attributes:
        key: Key columns. Files are sorted by these, so put the column that reads filter on first.
        prefer: Sort order for resolving rows with the same key; the first row is kept. The latest
            upsert breaks ties, and resolves all conflicts if this is empty.
        fold_every: Number of segments (at least two) compacted into one at each tier, to limit
            read amplification.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    prefer: Sequence[Column] = ()
    fold_every: int = 16
    _written: set[range] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def read(
        self, matching: DataFrame | None = None, predicate: Column | None = None
    ) -> DataFrame:
        """Read the current rows, optionally limited to the numeric keys in ``matching``.

        Like downstream filters on key columns, ``matching`` is applied before the merge and skips
        files and pages that cannot match. Building the range filter takes two passes over
        ``matching``, unless ``predicate`` supplies one like that from ``build_range_filter``.
        """
        df = self._load(self._current_folders())
        if matching is not None:
            predicate = build_range_filter(matching) if predicate is None else predicate
            df = df.filter(predicate).join(matching, matching.columns, "left_semi")
        return (
            self._winners(df)
            .filter(~F.col("_deleted"))
            .select(column_names(self.schema))
        )

    def exists(self) -> bool:
        """Return whether any upsert has been committed, without reading any rows."""
        return bool(self._current_folders())

    def upsert(self, df: DataFrame, deleted: Column | bool = False) -> DataFrame:
        """Upsert rows and return them as stored.

        Rows flagged by ``deleted`` are tombstones, which hide their key if they take precedence.
        """
        version = max((segment[-1] for segment in self._folders()), default=0) + 1
        versioned_df = df.select(
            *column_names(self.schema),
            F.lit(deleted).alias("_deleted"),
            F.lit(version).cast("long").alias("_upsert"),
        )
        new_segment = range(version, version + 1)
        self._write(versioned_df, new_segment)
        self._fold_up_to(version)
        return self._load([new_segment]).select(column_names(self.schema))

    def revise(self, before: DataFrame, after: DataFrame) -> None:
        """Replace the stored rows ``before`` with ``after``, writing only the changes."""
        columns = column_names(self.schema)

        def pack_rows(df: DataFrame, alias: str) -> DataFrame:
            return df.select(*self.key, F.struct(*columns).alias(alias))

        changes_df = (
            pack_rows(before, "_before")
            .join(pack_rows(after, "_after"), list(self.key), "full")
            .filter(~F.col("_before").eqNullSafe(F.col("_after")))
            .select(F.coalesce("_after", "_before").alias("_row"), "_after")
        )
        self.upsert(
            changes_df.select("_row.*", "_after"), deleted=F.col("_after").isNull()
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        return first_per_group(df, self.key, [*self.prefer, F.desc("_upsert")])

    def _fold_up_to(self, version: int) -> None:
        num_versions = 1
        while version % (num_versions * self.fold_every) == 0:
            num_versions *= self.fold_every
        if num_versions > 1:
            target_segment = range(version - num_versions + 1, version + 1)
            active_segments = self._current_folders()
            source_df = self._load(
                [seg for seg in active_segments if seg[0] in target_segment]
            )
            self._write(
                self._winners(source_df.repartitionByRange(*self.key)), target_segment
            )
            for obsolete_segment in self._written - {target_segment, *active_segments}:
                remove_owned_folder(self.spark, self._location(obsolete_segment))
                self._written.remove(obsolete_segment)

    def _current_folders(self) -> list[range]:
        """Return the committed segments that have not been superseded by compaction."""
        active_segments: list[range] = []
        for segment in sorted(
            self._folders("/_SUCCESS"), key=lambda seg: (seg[0], -len(seg))
        ):
            if not active_segments or segment[0] > active_segments[-1][-1]:
                active_segments.append(segment)
        return active_segments

    def _folders(self, marker: str = "") -> list[range]:
        paths = find_paths(self.spark, f"{self.path}/upserts-*{marker}")
        bounds = (path.removesuffix(marker).rsplit("-", 2)[1:] for path in paths)
        return [range(int(first), int(last) + 1) for first, last in bounds]

    def _location(self, segment: range) -> str:
        return f"{self.path}/upserts-{segment[0]:09d}-{segment[-1]:09d}"

    def _write(self, df: DataFrame, segment: range) -> None:
        writer = df.sortWithinPartitions(*self.key).write.mode("errorifexists")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(self._location(segment))
        self._written.add(segment)

    def _load(self, segments: Sequence[range]) -> DataFrame:
        schema = f"{self.schema}, _deleted boolean, _upsert bigint"
        if not segments:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(self._location, segments))
