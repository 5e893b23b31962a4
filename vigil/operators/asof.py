"""As-of join: attach to each row the latest rule of its key with a smaller seq.

Rules form a changelog (a later rule for a key replaces the earlier one). Rows
and rules are put on one seq axis, and the latest rule is carried forward with
a ``last`` prefix scan. That is balanced for a hot key, for a single key shared
by all rows, and for any number of rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.scan import Scan, prefix_scan


def asof_join(rows: DataFrame, rules: DataFrame, key: str, seq: str = "seq",
              rule_cols: list[str] | None = None, prefix: str = "rule_") -> DataFrame:
    """Rows with ``prefix + seq`` and ``rule_cols`` of the rule in force (nulls when none).

    The rule in force has the same key (exact, non-null) and the greatest
    seq strictly below the row's.
    """
    rule_cols = rule_cols or [c for c in rules.columns if c not in (key, seq)]
    out_names = {c: (f"{prefix}{c}" if c in rows.columns else c) for c in rule_cols}
    rule_struct = F.struct(F.col(seq).alias("s"), *[F.col(c).alias(c) for c in rule_cols])
    marked_rules = rules.select(F.col(key), F.col(seq), rule_struct.alias("_rule"),
                                F.lit(True).alias("_is_rule"))
    marked_rows = rows.withColumns({"_rule": F.lit(None).cast(marked_rules.schema["_rule"].dataType),
                                    "_is_rule": F.lit(False)})
    both = marked_rows.unionByName(marked_rules, allowMissingColumns=True)
    scanned = prefix_scan(both, [key], [seq, "_is_rule"], [Scan("_cur", "last", F.col("_rule"), inclusive=False)])
    result = scanned.where(~F.col("_is_rule"))
    result = result.withColumn("_cur", F.when(F.col(key).isNotNull(), F.col("_cur")))
    return result.select(*rows.columns, F.col("_cur.s").alias(f"{prefix}{seq}"),
                         *[F.col(f"_cur.{c}").alias(out_names[c]) for c in rule_cols])
