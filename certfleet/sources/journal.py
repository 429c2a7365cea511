"""A journal of short entries, written atomically on any file system."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from certfleet.sources.workspace import create_empty_file, find_paths


@dataclass(frozen=True)
class Journal:
    """An append-only sequence of entries in a directory. Supports one writer at a time.

    Each entry is encoded in the name of an empty marker file, so it is never partially written.
    Spark's readers ignore these files.
    """

    spark: SparkSession
    folder: str

    def latest(self) -> str | None:
        """Return the latest entry, or ``None`` if the journal is empty."""
        return self._last()[1]

    def add(self, entry: str) -> None:
        """Append an entry, which must be valid as part of a file name."""
        create_empty_file(
            self.spark, f"{self.folder}/_note-{self._last()[0] + 1:09d}-{entry}"
        )

    def _last(self) -> tuple[int, str | None]:
        paths = find_paths(self.spark, f"{self.folder}/_note-*")
        entries = (path.rpartition("/_note-")[2].split("-", 1) for path in paths)
        return max(
            ((int(seq_num), entry) for seq_num, entry in entries), default=(0, None)
        )
