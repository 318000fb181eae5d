"""Column expressions shared by every catalogue job.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or exponent number such as 95, 95.0, -.5 or 1.0333e+07.
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
# A whole number such as 4100000000004 or -7.
WHOLE_PATTERN = r"\A[+-]?[0-9]+\z"
# A plain decade label: exactly four ASCII digits.
PLAIN_DECADE_PATTERN = r"\A[0-9]{4}\z"
# The white-space characters stripped from the ends of a label: ASCII white
# space, the separators U+001C to U+001F and U+0085, and the Unicode space
# characters (no-break space, ogham mark, U+2000 to U+200A, line and paragraph
# separators, narrow no-break, medium mathematical and ideographic space).
EDGE_SPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: str | Column) -> Column:
    """NaN means missing in the catalogue; Spark keeps NaN apart from null."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def split_labels(c: str | Column) -> Column:
    """Comma-joined labels to an array, every piece kept exactly as written.

    ``'Action,'`` gives ``['Action', '']`` and ``''`` gives ``['']``; a null
    text gives a null array.
    """
    return F.split(col_of(c), ",", -1)


def strip_edges(c: str | Column) -> Column:
    """The text without leading or trailing white space (``btrim``, no regex)."""
    return F.btrim(col_of(c), F.lit(EDGE_SPACE))


def parse_decimal(c: str | Column) -> Column:
    """Text to double when it reads as a decimal number, else null.

    Surrounding white space is ignored. Spark's own cast would also accept
    forms such as ``1990d`` or ``Infinity``; the pattern rules those out.
    """
    text = strip_edges(col_of(c).cast("string"))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_whole(c: str | Column) -> Column:
    """Text to bigint when it is a whole number that fits, else null."""
    text = strip_edges(col_of(c))
    return F.when(text.rlike(WHOLE_PATTERN), text.try_cast("bigint"))


def decade_number(c: str | Column, data_type: str) -> Column:
    """The decade as a double: numeric decades cast, text decades parsed."""
    if data_type in ("string", "varchar", "char"):
        return parse_decimal(c)
    return col_of(c).cast("double")


def positive_amount(c: str | Column) -> Column:
    """True when the amount is present, not NaN and strictly above zero."""
    v = col_of(c)
    return v.isNotNull() & ~F.isnan(v) & (v > 0)


def present_amount(c: str | Column) -> Column:
    """True when the amount is neither null nor NaN."""
    v = col_of(c)
    return v.isNotNull() & ~F.isnan(v)


def roi(revenue: str | Column, budget: str | Column) -> Column:
    """Net gain per unit of budget: 2.0 means +200%.

    Null when an amount is missing or the budget is zero.
    """
    rev = missing_to_null(revenue)
    bud = missing_to_null(budget)
    return F.try_divide(rev - bud, bud)


def percentage(part: str | Column, total: str | Column) -> Column:
    """100 * part / total, taken in that order so the result is rounded once."""
    return F.try_divide(col_of(part).cast("double") * F.lit(100.0), col_of(total).cast("double"))


def normal_form(c: str | Column) -> Column:
    """A label with surrounding white space removed and lower-cased."""
    return F.lower(strip_edges(c))


def is_plain_decade(c: str | Column) -> Column:
    return col_of(c).rlike(PLAIN_DECADE_PATTERN)
