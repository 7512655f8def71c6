"""Column expressions shared by every job: cleaning, date parsing, period keys and vectors.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so it stays inside
whole-stage code generation and never calls back into Python.
"""

from revisio.functions.clean import (
    finite,
    finite_round,
    is_finite,
    round_half_away,
    strip_ws,
    to_double_or_null,
)
from revisio.functions.dates import (
    month_label,
    parse_event_date,
    quarter_index,
    quarter_label,
    try_date,
    ym_to_month_index,
    month_index,
    month_index_label,
)
from revisio.functions.vectors import pack_vector, pack_vector_map

__all__ = [
    "finite",
    "finite_round",
    "is_finite",
    "round_half_away",
    "strip_ws",
    "to_double_or_null",
    "month_label",
    "parse_event_date",
    "quarter_index",
    "quarter_label",
    "try_date",
    "ym_to_month_index",
    "month_index",
    "month_index_label",
    "pack_vector",
    "pack_vector_map",
]
