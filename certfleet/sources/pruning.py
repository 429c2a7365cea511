"""Range predicates that enable data skipping for key lookups."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certfleet.functions.times import floor_div

_MAX_RANGES = 16


def build_range_filter(keys_df: DataFrame) -> Column:
    """Build a predicate of a few ranges that covers every row in a DataFrame of integer keys.

    A join alone scans the whole table. Applying this predicate first lets Parquet skip files and
    pages outside the ranges. Keys are bucketed by the first column, so an outlier does not widen
    the range of the other keys. ``keys_df`` is evaluated eagerly.
    """
    first_col = keys_df.columns[0]
    min_key, max_key = keys_df.agg(F.min(first_col), F.max(first_col)).first()
    if min_key is None:
        return F.lit(False)
    bucket_width = 1 << ((max_key - min_key) // _MAX_RANGES).bit_length()
    bound_exprs = [
        F.array(F.min(name), F.max(name)).alias(name) for name in keys_df.columns
    ]
    bounds = (
        keys_df.groupBy(floor_div(F.col(first_col), bucket_width))
        .agg(*bound_exprs)
        .collect()
    )
    filters = (
        [F.col(name).between(*row[name]) for name in keys_df.columns] for row in bounds
    )
    return reduce(or_, (reduce(and_, bucket_filters) for bucket_filters in filters))
