"""Build the report of expired, expiring and invalid endpoints from stored results."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certfleet.functions.vocabulary import CERT_OK


def is_expired() -> Column:
    """Return whether ``cert_status`` contains "expired", ignoring case."""
    return F.lower("cert_status").contains("expired")


def is_expiring() -> Column:
    """Return whether ``cert_status`` contains "expiring", ignoring case."""
    return F.lower("cert_status").contains("expiring")


def is_invalid() -> Column:
    """Return whether a result is a failure of any kind not already reported as expired."""
    return (F.col("issue_category") != CERT_OK) & ~is_expired()


class Section(NamedTuple):
    """A report section and the predicate that selects its bucket of results."""

    number: int
    title: str
    bucket: str
    count_column: str
    holds: Callable[[], Column]
    columns: tuple[str, ...]

    def results(self, results: DataFrame) -> DataFrame:
        """Filter results to this section's bucket, keeping all columns."""
        return results.filter(self.holds())

    def rows(self, results: DataFrame) -> DataFrame:
        """Return this section's results with only the columns shown in the report."""
        return self.results(results).select(*self.columns)


EXPIRED_SECTION = Section(
    number=1,
    title="Expired Certificates",
    bucket="expired",
    count_column="expired",
    holds=is_expired,
    columns=("hostname", "port", "cert_issuer", "valid_to"),
)
EXPIRING_SECTION = Section(
    number=2,
    title="Expiring Soon Certificates",
    bucket="expiring",
    count_column="expiring_soon",
    holds=is_expiring,
    columns=("hostname", "port", "cert_issuer", "valid_to", "days_to_expiry"),
)
INVALID_SECTION = Section(
    number=3,
    title="Invalid Certificates",
    bucket="invalid",
    count_column="invalid",
    holds=is_invalid,
    columns=("hostname", "port", "error_message"),
)
SECTIONS = (EXPIRED_SECTION, EXPIRING_SECTION, INVALID_SECTION)

_PRINTED_COLUMNS = tuple(
    dict.fromkeys(name for section in SECTIONS for name in section.columns)
)


class Buckets(NamedTuple):
    """The full results for each section, as uncollected DataFrames."""

    expired: DataFrame
    expiring: DataFrame
    invalid: DataFrame


def get_latest_run_date(results: DataFrame) -> DataFrame:
    """Return one row with the maximum ``run_date`` by string order, or null if there is none."""
    return results.agg(F.max("run_date").alias("run_date"))


def filter_latest_run(results: DataFrame) -> DataFrame:
    """Filter results to the latest run in the whole table."""
    return results.filter(F.col("run_date") == get_latest_run_date(results).scalar())


def lowercase_status(results: DataFrame) -> DataFrame:
    """Lowercase ``cert_status``, since older writers used inconsistent casing."""
    return results.withColumn("cert_status", F.lower("cert_status"))


def split_buckets(results: DataFrame) -> Buckets:
    """Split results into the three buckets. A free-text status can match two buckets, or none."""
    normalized_df = lowercase_status(results)
    return Buckets(*(section.results(normalized_df) for section in SECTIONS))


def label_buckets(results: DataFrame) -> DataFrame:
    """Return the rows of ``split_buckets`` as one table with a ``bucket`` column, in one scan."""
    return _explode_sections(lowercase_status(results)).select(
        "section.bucket", *results.columns
    )


def build_report_rows(results: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build one table of all sections' rows, with nulls in the columns a section does not show."""

    def mask_column(name: str) -> Column:
        section_numbers = [
            section.number for section in SECTIONS if name in section.columns
        ]
        return F.when(
            F.col("section.section_no").isin(section_numbers), F.col(name)
        ).alias(name)

    return _explode_sections(results).select(
        *keep,
        "section.section_no",
        "section.title",
        *map(mask_column, _PRINTED_COLUMNS)
    )


def compute_summary_counts(results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the results in each bucket. Without ``by``, returns one row even for empty input."""
    return results.groupBy(*by).agg(
        *(
            F.count_if(section.holds()).alias(section.count_column)
            for section in SECTIONS
        )
    )


def build_section_headings(summary: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build section headings per ``compute_summary_counts`` row, with a note for empty sections."""
    section_structs = [
        F.struct(
            F.lit(section.number).alias("section_no"),
            F.lit(section.title).alias("title"),
            F.col(section.count_column).alias("n"),
        )
        for section in SECTIONS
    ]
    return summary.select(*keep, F.inline(F.array(*section_structs))).withColumns(
        {
            "heading": F.format_string("%s (Count: %d)", "title", "n"),
            "empty_note": F.when(
                F.col("n") == 0, F.format_string("No %s.", F.lower("title"))
            ),
        }
    )


def _explode_sections(results: DataFrame) -> DataFrame:
    """Explode each result into one row per matching ``section``."""
    section_matches = [
        F.when(
            section.holds(),
            F.struct(
                F.lit(section.number).alias("section_no"),
                F.lit(section.title).alias("title"),
                F.lit(section.bucket).alias("bucket"),
            ),
        )
        for section in SECTIONS
    ]
    exploded_df = results.withColumn("section", F.explode(F.array(*section_matches)))
    return exploded_df.filter(F.col("section").isNotNull())
