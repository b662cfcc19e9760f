"""Blood-pressure bands and the alert rule.

The bands are the pipeline's demonstration thresholds, not clinical guidance;
every classifier takes them as a parameter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalake.functions.expressions import normalized_label


@dataclass(frozen=True)
class Bands:
    """Ordered bands: the first whose strict lower bound the value exceeds wins.

    ``upper`` lists ``(code, label, exclusive_lower_bound)`` from the highest
    band down; ``floor`` is the band for everything at or below the last bound.
    """

    upper: tuple[tuple[str, str, float], ...]
    floor: tuple[str, str]

    def _pick(self, value: Column, part: int) -> Column:
        out = F.when(value.isNull(), F.lit(None).cast("string"))
        for band in self.upper:
            out = out.when(value > F.lit(band[2]), F.lit(band[part]))
        return out.otherwise(F.lit(self.floor[part]))

    def code(self, value: Column) -> Column:
        return self._pick(value, 0)

    def label(self, value: Column) -> Column:
        return self._pick(value, 1)

    def code_of_label(self, label: Column) -> Column:
        """Maps a stored label to its band code ignoring case and spaces; others give NULL."""
        norm = normalized_label(label)
        out = F.when(F.lit(False), F.lit(None).cast("string"))
        for code, name in [(b[0], b[1]) for b in self.upper] + [self.floor]:
            out = out.when(norm == F.lit(name.lower()), F.lit(code))
        return out


# Systolic bands, mmHg: > 270 Abnormal, > 200 Critical high, > 140 High,
# > 110 Normal, > 100 Low, otherwise Critical Low.
SYSTOLIC = Bands(
    upper=(
        ("A", "Abnormal", 270),
        ("HH", "Critical high", 200),
        ("H", "High", 140),
        ("N", "Normal", 110),
        ("L", "Low", 100),
    ),
    floor=("LL", "Critical Low"),
)

# Diastolic bands, mmHg: > 230 Abnormal, > 180 Critical high, > 120 High,
# > 80 Normal, > 60 Low, otherwise Critical Low.
DIASTOLIC = Bands(
    upper=(
        ("A", "Abnormal", 230),
        ("HH", "Critical high", 180),
        ("H", "High", 120),
        ("N", "Normal", 80),
        ("L", "Low", 60),
    ),
    floor=("LL", "Critical Low"),
)

# Labels that raise an alert, compared lower-cased and trimmed. High and Low do not.
ALERT_LABELS = ("critical high", "critical low", "abnormal")


def is_alert_label(label: Column | str) -> Column:
    return F.coalesce(normalized_label(label).isin(*ALERT_LABELS), F.lit(False))


def alerting(systolic_label: Column | str, diastolic_label: Column | str) -> Column:
    """True when either component's stored label is critical or abnormal."""
    return is_alert_label(systolic_label) | is_alert_label(diastolic_label)
