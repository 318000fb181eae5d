"""Column-level functions: label splitting, number parsing, ROI and shares."""

from cinekpi.functions.scalars import (
    decade_number,
    is_plain_decade,
    missing_to_null,
    normal_form,
    parse_decimal,
    parse_whole,
    percentage,
    positive_amount,
    present_amount,
    roi,
    split_labels,
    strip_edges,
)

__all__ = [
    "decade_number",
    "is_plain_decade",
    "missing_to_null",
    "normal_form",
    "parse_decimal",
    "parse_whole",
    "percentage",
    "positive_amount",
    "present_amount",
    "roi",
    "split_labels",
    "strip_edges",
]
