"""Throughput units: powers of 1024 bytes, case-sensitive.

``KB`` .. ``TB`` are 1024^1 .. 1024^4 bytes; ``Kb`` .. ``Tb`` an eighth of
those.  Each also has the long spellings ``KByte``/``KBytes`` and
``Kbit``/``Kbits``.  Anything else is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_UNIT = "MB"


def _table() -> dict[str, float]:
    out: dict[str, float] = {}
    for power, prefix in enumerate("KMGT", start=1):
        size = float(1024 ** power)
        for suffix in ("B", "Byte", "Bytes"):
            out[prefix + suffix] = size
        for suffix in ("b", "bit", "bits"):
            out[prefix + suffix] = size / 8
    return out


UNIT_BYTES: dict[str, float] = _table()


def unit_bytes(unit: str) -> float:
    """Bytes in one ``unit``; raises ``ValueError`` for an unknown spelling."""
    try:
        return UNIT_BYTES[unit]
    except KeyError:
        raise ValueError(f"unknown unit {unit!r}; expected one of {sorted(UNIT_BYTES)}") from None


def unit_bytes_col(unit: Column) -> Column:
    """Bytes per unit for a column of unit names (null for unknown ones)."""
    pairs = []
    for name, size in UNIT_BYTES.items():
        pairs += [F.lit(name), F.lit(size)]
    return F.try_element_at(F.create_map(*pairs), unit)


def is_valid_unit(unit: Column) -> Column:
    return unit.isin(list(UNIT_BYTES))
