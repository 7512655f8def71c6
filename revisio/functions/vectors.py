"""Fixed-length horizon vectors that keep null positions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revisio.functions.clean import finite_round


def pack_vector(prefix: str, n: int = 5, digits: int | None = 5, sep: str = "_") -> Column:
    """``[p_0, ..., p_{n-1}]`` with NaN and infinities as null, optionally rounded."""
    return F.array(*[finite_round(F.col(f"{prefix}{sep}{h}" if sep is not None else f"{prefix}{h}"), digits)
                     for h in range(n)])


def pack_vector_map(entries: list[tuple[str, Column]]) -> Column:
    """A ``map<string, array<double>>`` of named vectors, leaving out vectors whose values are all null."""
    m = F.create_map(*[x for name, vec in entries for x in (F.lit(name), vec)])
    return F.map_filter(m, lambda k, v: v.isNotNull() & F.exists(v, lambda x: x.isNotNull()))
