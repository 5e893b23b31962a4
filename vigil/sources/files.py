"""Plain sources and sinks: text lines, literal rows, delimited text, sockets and the console."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def text_scan(spark: SparkSession, path: str, folders: tuple[str, ...] = ()) -> DataFrame:
    """One row per line (column ``value``), with the names of its ``folders`` (``<name>=<value>``) as text."""
    return spark.read.schema(", ".join(f"{name} string" for name in ("value", *folders))).text(path)


def collection_source(spark: SparkSession, rows: list, schema: StructType | str, partitions: int | None = None):
    """A table from literal rows, spread over ``partitions`` partitions when given."""
    df = spark.createDataFrame(rows, schema)
    return df.repartition(partitions) if partitions else df


def delimited_scan(lines: DataFrame, fields: dict[str, str], column: str = "value",
                   separator: str = r"\s+") -> DataFrame:
    """Split each line on ``separator`` and convert field i to its type; bad values become null."""
    parts = F.split(F.regexp_replace(column, r"^\s+|\s+$", ""), separator)
    return lines.select(*[F.get(parts, i).try_cast(t).alias(name) for i, (name, t) in enumerate(fields.items())])


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Unbounded text lines from a TCP socket (for demos; not fault tolerant)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def console_sink(df: DataFrame, rows: int = 20) -> StreamingQuery | None:
    """Print a batch DataFrame, or start a console sink for a streaming one."""
    if df.isStreaming:
        return df.writeStream.format("console").option("numRows", rows).option("truncate", "false").start()
    df.show(rows, truncate=False)
    return None


def monthly_text_sink(df: DataFrame, line: Column, ts: Column, path: str) -> None:
    """Write text lines into one folder per UTC month of ``ts`` (``month=yyyy-MM``)."""
    from vigil.functions.timeutil import utc_format
    df.select(line.alias("value"), utc_format(ts, "yyyy-MM").alias("month")).write.partitionBy("month").text(path)
