"""Numeric cleaning: non-finite values become null, text cells become finite doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")

# Leading and trailing white space, Unicode-aware (Java's \s alone is ASCII only).
_WS_EDGES = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"
# A decimal or scientific number, nothing else: rejects '1.5x', 'n/a', 'NaN', 'inf' and '1d'.
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for a finite double; false for null, NaN and +/- infinity (NaN sorts above infinity)."""
    c = _c(c)
    return c.isNotNull() & (c < F.lit(_INF)) & (c > F.lit(-_INF))


def finite(c: Column | str) -> Column:
    """The value if finite, else null."""
    c = _c(c)
    return F.when(is_finite(c), c)


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero (Spark's ``round``)."""
    return F.round(_c(c), digits)


def finite_round(c: Column | str, digits: int | None) -> Column:
    """Finite value, optionally rounded."""
    v = finite(c)
    return v if digits is None else round_half_away(v, digits)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind, and a byte-order mark."""
    return F.regexp_replace(_c(c), _WS_EDGES, "")


def parse_number(c: Column | str) -> Column:
    """A trimmed text cell read as a double when it is a plain decimal or scientific number, else
    null ('.', 'NA', blanks, 'NaN', 'inf' and junk such as '1.5x' give null). Overflow gives an
    infinity, so follow with ``finite`` on the resulting column."""
    c = _c(c)
    return F.when(c.rlike(_NUMBER), c.try_cast("double"))


def to_double_or_null(c: Column | str) -> Column:
    """Parse a text cell as a finite double. '.', 'NA', blanks and junk such as '1.5x' give null.

    For wide tables prefer ``parse_number`` into a column, then ``finite`` of that column: this
    form repeats the parse inside the finiteness check."""
    return finite(parse_number(strip_ws(c)))
