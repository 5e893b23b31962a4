"""Find which of many terms occur in a text, by an equi-join instead of comparing every text with every term."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Leading characters of a term by which texts look it up.
KEY_LENGTH = 5
#: Up to so many distinct terms are a constant of the plan and searched for one by one.
FEW_TERMS = 1000


def _pieces(text: Column, size: int) -> Column:
    """Hashes of the distinct runs of ``size`` characters of a text; Spark finds distinct numbers far faster than strings."""
    def runs(characters: Column) -> Column:
        last = F.size(characters) - size + 1
        found = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.array_join(F.slice(characters, i, size), "")))
        return F.when(last > 0, F.array_distinct(found)).otherwise(F.array().cast("array<long>"))

    # As the value of a lambda, the characters are split once per text and not once per run.
    return F.transform(F.array(F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))), runs)[0]


def containing(rows: DataFrame, column: str, terms: DataFrame, term: str, always: Column | None = None) -> DataFrame:
    """Pairs of a row and a term that its text contains, with the columns of both; column names must differ.

    With many terms, each text is cut into the runs of characters that may begin
    a term, so it only meets terms that begin like one of them. Terms for which
    ``always`` holds are paired with every text that isn't null.
    """
    free = F.lit(False) if always is None else always
    few = terms.where(F.col(term).isNotNull()).select(term, free.alias("free")).distinct().limit(FEW_TERMS + 1).collect()
    if len(few) <= FEW_TERMS:
        known = F.from_json(F.lit(json.dumps([[t, str(int(f))] for t, f in few])), "array<array<string>>")
        found = F.transform(F.filter(known, lambda t: (t[1] == "1") | F.contains(F.col(column), t[0])), lambda t: t[0])
        hits = rows.where(F.col(column).isNotNull()).withColumn("_key", F.explode(found))
        return hits.join(terms, F.col("_key") == F.col(term)).drop("_key")
    keyed = terms.where(F.col(term).isNotNull()).withColumn("_always", free).withColumn(
        "_key", F.when(free, "").otherwise(F.substring(term, 1, KEY_LENGTH)))
    none = F.xxhash64(F.lit(""))
    sizes = [r[0] for r in keyed.select(F.length("_key")).distinct().collect()]  # at most KEY_LENGTH + 1 values
    keys = F.flatten(F.array(*[_pieces(F.col(column), n) if n else F.array(none) for n in sizes])) if sizes else F.array().cast("array<long>")
    met = rows.where(F.col(column).isNotNull()).withColumn("_key", F.explode(keys)).join(keyed.withColumn("_key", F.xxhash64("_key")), "_key")
    return met.where(F.col("_always") | F.contains(F.col(column), F.col(term))).drop("_key", "_always")
