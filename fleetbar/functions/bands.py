"""Alert bands: a measure's position against a scale's ordered edges.

``band`` counts the edges a value passes, from 0.  On an inclusive scale
(``>=``) a value equal to an edge passes it; on a strict one (``>``) it does
not.  Null in, null out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scale:
    edges: tuple[float, ...]
    inclusive: bool
    meaning: str


# The nine status-bar scales: edges in ascending order, and whether a value on
# an edge passes it.
SCALES: dict[str, Scale] = {
    "cpu": Scale((50, 80), True, "1 warning, 2 urgent"),
    "temperature": Scale((70, 90), True, "1 warning, 2 urgent"),
    "temperature_level": Scale((45, 55, 65, 75), True, "five levels"),
    "memory": Scale((70, 80, 90), False, "3 is worst; never urgent"),
    "disk_free": Scale((10,), True, "0 is low"),
    "battery_decile": Scale((10, 20, 30, 40, 50, 60, 70, 80), True, "nine bands, 0 urgent"),
    "battery_level": Scale((20, 45, 70, 95), True, "five levels"),
    "battery_discharge": Scale((20, 40, 60, 85), True, "0 is worst, 4 no warning"),
    "battery_quintile": Scale((20, 40, 60, 80), False, "five levels"),
}


def count_passed(value: Column, edges, inclusive: bool) -> Column:
    """Number of ``edges`` that ``value`` passes; null when ``value`` is null."""
    total = F.lit(0)
    for edge in edges:
        passed = value >= F.lit(edge) if inclusive else value > F.lit(edge)
        total = total + passed.cast("int")
    return F.when(value.isNotNull(), total)


def band(value: Column, scale: str) -> Column:
    """Band of ``value`` on one of the named ``SCALES``."""
    s = SCALES[scale]
    return count_passed(value, s.edges, s.inclusive)


def two_level(value: Column, warn: Column, crit: Column) -> Column:
    """2 when ``value >= crit``, else 1 when ``value >= warn``, else 0 (urgent test first)."""
    return (F.when(value.isNull(), F.lit(None).cast("int"))
            .when(value >= crit, 2).when(value >= warn, 1).otherwise(0))


def classify(df, col: str, scale: str, name: str = "band"):
    """Add column ``name``: the band of ``col`` on one of the named ``SCALES``."""
    return df.withColumn(name, band(F.col(col), scale))
