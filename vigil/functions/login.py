"""Login log line format: recognising, splitting and converting lines.

A line is one login attempt (EVALUATE) or the record that it passed (SUCCESS):

    INFO <yyyy-MM-dd HH:mm:ss> <app> <EVALUATE|SUCCESS> [<username>] <uuid>
         "<shuffled password>" <city> "<lon>,<lat>" [<f1>,<f2>,...] "<device>"

The pattern is unanchored and case-insensitive. Matching, splitting and
converting are plain column expressions, so the parse runs inside whole-stage
code generation and the scan can prune every column but the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The accepted line format. Groups: time, app, kind, username, uuid, password,
# city, coordinates (longitude first), typing features, device.
LOGIN_LINE_PATTERN = (
    r'INFO\s+(\d{4}-\d{2}-\d{2}\s+\d{2}:\d{2}:\d{2})\s+([a-z0-9一-龥]*)\s+(EVALUATE|SUCCESS)\s+'
    r'\[([a-z0-9一-龥]*)\]\s+([a-z0-9]{32})\s+"([a-z0-9.\-,]{6,12})"\s+([a-z一-龥]*)\s+'
    r'"([0-9.,]*)"\s+\[([0-9,.]*)\]\s"(.*)"'
)

_FLAGS = "(?i)"
_SEP = "\u0001"
FIELDS = ["time", "app", "kind", "username", "uuid", "password", "city", "coords", "features", "device"]

# One regex pass rewrites a matching line into its ten groups joined by a
# control character.
_WHOLE = _FLAGS + r"\A(?s:.*?)" + LOGIN_LINE_PATTERN + r"(?s:.*)\z"
_GROUPS = _SEP.join(f"${i}" for i in range(1, 11))


def matches_login_format(line: Column) -> Column:
    return line.rlike(_FLAGS + LOGIN_LINE_PATTERN)


def split_login_line(line: Column) -> Column:
    """Array of the ten captured groups of a matching line."""
    return F.split(F.regexp_replace(line, _WHOLE, _GROUPS), _SEP, -1)


def captured(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep lines in the login format and add the ten captured groups as columns."""
    parts, line = F.col("_parts"), F.col(line_col)
    # Rewriting leaves other lines as they are, without separators unless they hold some themselves.
    fits = lambda p: (F.size(p) >= len(FIELDS)) & (~F.contains(line, F.lit(_SEP)) | matches_login_format(line))
    out = df.where(line.isNotNull()).withColumn("_parts", F.explode(F.filter(F.array(split_login_line(line)), fits)))
    return out.withColumns({f"g_{name}": parts.getItem(i) for i, name in enumerate(FIELDS)}).drop("_parts")


def with_conversions(df: DataFrame) -> DataFrame:
    """Convert captured groups: UTC time, coordinates and feature vector.

    Adds ``ts`` (null for an impossible date), ``lon``/``lat``/``features``
    (null when not numbers) and ``reject_reason`` (null for good lines).
    """
    # Each step is a projection of its own, so that no text is taken apart or converted twice.
    df = df.withColumns({
        "_time": F.regexp_replace(F.col("g_time"), r"\s+", " "),
        "_coords": F.split(F.col("g_coords"), ",", -1),
        "features": F.split(F.col("g_features"), ",", -1).try_cast("array<double>"),
    })
    lon_text, lat_text = F.get("_coords", 0), F.get("_coords", 1)
    df = df.withColumns({
        "ts": F.try_to_timestamp(F.concat(F.col("_time"), F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")),
        "day_text": F.substring("_time", 1, 10),
        "hour": F.substring("_time", 12, 2).cast("int"),
        "lon": lon_text.try_cast("double"),
        "lat": lat_text.try_cast("double"),
    })
    given = lambda number, text: F.coalesce(F.col(number).isNotNull() & (F.length(text) > 0), F.lit(False))
    numbers_ok = given("lon", lon_text) & given("lat", lat_text) & (F.size(F.array_compact("features")) == F.size("features"))
    reason = F.when(F.col("ts").isNull(), F.lit("bad_time")).when(~numbers_ok, F.lit("bad_number"))
    return df.withColumn("reject_reason", reason).drop("_time", "_coords")


LOGIN_COLUMNS = ["seq", "ts", "app", "kind", "username", "uuid", "password", "city",
                 "lon", "lat", "features", "device"]


def event_columns() -> list:
    """Typed event columns of converted rows, plus UTC calendar helpers.

    ``day`` is the UTC date, ``weekday`` the UTC weekday (1 = Sunday) and
    ``hour`` the UTC hour of the logged time.
    """
    day = F.when(F.col("ts").isNotNull(), F.to_date(F.col("day_text")))
    return [
        F.col("seq"), F.col("ts"),
        F.col("g_app").alias("app"),
        F.upper(F.col("g_kind")).alias("kind"),
        F.col("g_username").alias("username"),
        F.col("g_uuid").alias("uuid"),
        F.col("g_password").alias("password"),
        F.col("g_city").alias("city"),
        F.col("lon"), F.col("lat"), F.col("features"),
        F.col("g_device").alias("device"),
        day.alias("day"),
        F.dayofweek(day).alias("weekday"),
        F.col("hour"),
    ]


def redacted_line() -> Column:
    """The raw line with its password group blanked out (rejected lines are read by people)."""
    return F.replace(F.col("line"), F.concat(F.lit('"'), F.col("g_password"), F.lit('"')), F.lit('"***"'))


def login_events(converted: DataFrame) -> DataFrame:
    """Accepted rows as typed login events."""
    return converted.where(F.col("reject_reason").isNull()).select(*event_columns())


def login_rejects(converted: DataFrame) -> DataFrame:
    """Lines in the login format whose values cannot be converted, password blanked out."""
    bad = converted.where(F.col("reject_reason").isNotNull())
    return bad.select("seq", "received_at", F.col("reject_reason").alias("reason"), redacted_line().alias("line"))
