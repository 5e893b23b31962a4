"""Number formatting for text exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_text(c: Column) -> Column:
    """Shortest decimal text of a double, never in exponent form, with at least one fraction digit."""
    text = c.cast("string")
    plain = F.when(text.rlike("[eE]"),
                   F.regexp_replace(F.regexp_replace(c.cast("decimal(38,12)").cast("string"), "0+$", ""),
                                    r"\.$", "")).otherwise(text)
    return F.when(plain.rlike(r"^-?\d+$"), F.concat(plain, F.lit(".0"))).otherwise(plain)
