"""DataFrame-to-DataFrame operators the catalogue KPIs are composed from."""

from cinekpi.operators.aggregates import (
    count_by_keys,
    frequencies,
    grand_total,
    mean_by_keys,
    non_null_keys,
    partition_total,
    ratio_of_sums,
    relative_frequencies,
)
from cinekpi.operators.filters import drop_missing, keep_positive
from cinekpi.operators.labels import explode_labels, split_label_column
from cinekpi.operators.ranking import (
    keep_keys,
    most_frequent,
    sort_ascending,
    sort_descending,
    top_rows,
)
from cinekpi.operators.versions import distinct_rows, latest_by_key

__all__ = [
    "count_by_keys",
    "distinct_rows",
    "drop_missing",
    "explode_labels",
    "frequencies",
    "grand_total",
    "keep_keys",
    "keep_positive",
    "latest_by_key",
    "mean_by_keys",
    "most_frequent",
    "non_null_keys",
    "partition_total",
    "ratio_of_sums",
    "relative_frequencies",
    "sort_ascending",
    "sort_descending",
    "split_label_column",
    "top_rows",
]
