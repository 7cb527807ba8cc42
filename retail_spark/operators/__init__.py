"""DataFrame-to-DataFrame operators: ordering, cleaning, profiling,
constraint checks, one version per key, joins, loading and layout."""

from retail_spark.operators.cleaning import (
    clean_listings,
    dedupe_first,
    drop_column,
    drop_null_rows,
    fill_constants,
    fill_median,
    fill_median_approx,
    labelled_bins,
    sale_band,
)
from retail_spark.operators.constraints import (
    SHOP_TABLES,
    TableSpec,
    apply_defaults,
    check_violations,
    folded_duplicates,
    key_violations,
    length_violations,
    not_null_violations,
    orphan_references,
    type_violations,
)
from retail_spark.operators.joins import left_join_skew_safe
from retail_spark.operators.layout import date_range_filter, read_clustered, write_clustered
from retail_spark.operators.loading import bad_date_lines, type_order_lines
from retail_spark.operators.ordering import forward_fill, head, ordered_blocks, row_ordinal, tail
from retail_spark.operators.profiling import (
    duplicate_audit,
    missing_counts,
    null_and_blank_counts,
    null_mask,
    schema_report,
)
from retail_spark.operators.quantiles import approx_median, exact_median
from retail_spark.operators.snapshots import merge_latest, read_latest
from retail_spark.operators.versions import first_by_batch, latest_per_key

__all__ = [
    "SHOP_TABLES",
    "TableSpec",
    "apply_defaults",
    "approx_median",
    "bad_date_lines",
    "check_violations",
    "clean_listings",
    "date_range_filter",
    "dedupe_first",
    "drop_column",
    "drop_null_rows",
    "duplicate_audit",
    "exact_median",
    "fill_constants",
    "fill_median",
    "fill_median_approx",
    "first_by_batch",
    "folded_duplicates",
    "forward_fill",
    "head",
    "key_violations",
    "labelled_bins",
    "latest_per_key",
    "left_join_skew_safe",
    "length_violations",
    "merge_latest",
    "missing_counts",
    "not_null_violations",
    "null_and_blank_counts",
    "null_mask",
    "ordered_blocks",
    "orphan_references",
    "read_clustered",
    "read_latest",
    "row_ordinal",
    "sale_band",
    "schema_report",
    "tail",
    "type_order_lines",
    "type_violations",
    "write_clustered",
]
