"""Writers: JSON Lines, CSV, append-only tables and JDBC tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# CSV options: header, double-quote escaping as in RFC 4180, no trimming.
# Empty strings are written as "" and nulls as nothing, so both survive a
# read-back.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Timestamps keep their microseconds in JSON.
JSON_TIMESTAMPS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per row, null fields written as null."""
    df.write.mode(mode).option("ignoreNullFields", "false").options(**JSON_TIMESTAMPS).json(path)


def read_json_lines(spark, path: str, schema) -> DataFrame:
    """Read back :func:`write_json_lines` output."""
    return spark.read.schema(schema).options(**JSON_TIMESTAMPS).json(path)


def write_raw_records(df: DataFrame, path: str, raw: str = "record", keys: list[str] | None = None,
                      mode: str = "errorifexists") -> None:
    """JSON Lines whose ``raw`` column is already JSON text: each line is
    ``{"<key>":...,"record":<raw>}`` with the record embedded as an object,
    keys and values unchanged."""
    keys = keys or ["poll_id", "pos"]
    parts = []
    for i, k in enumerate(keys):
        parts += [F.lit(("{" if i == 0 else ",") + f'"{k}":'), F.coalesce(F.col(k).cast("string"), F.lit("null"))]
    parts += [F.lit(f',"{raw}":'), F.coalesce(F.col(raw), F.lit("null")), F.lit("}")]
    df.select(F.concat(*parts).alias("value")).write.mode(mode).text(path)


def read_raw_records(spark, path: str, raw: str = "record", keys: list[str] | None = None) -> DataFrame:
    """Read back :func:`write_raw_records` output; ``raw`` comes back as the
    record's JSON text."""
    keys = keys or ["poll_id", "pos"]
    schema = ", ".join([f"`{k}` bigint" for k in keys] + [f"`{raw}` string"])
    lines = spark.read.text(path)
    parsed = lines.select(F.from_json("value", schema).alias("r"))
    return parsed.select(*[F.col("r")[k].alias(k) for k in keys], F.col("r")[raw].alias(raw))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header in column order and no index column."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def append_records(df: DataFrame, table_path: str) -> None:
    """Bulk append without de-duplication: appending the same rows twice
    stores them twice."""
    df.write.mode("append").parquet(table_path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "append") -> None:
    """Load rows into a database table over a connection the caller gives."""
    df.write.jdbc(url=url, table=table, mode=mode, properties=properties or {})


# Stand-in for a quoted empty field while reading CSV: Spark otherwise reads
# both "" and an empty field as null.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv(spark, path: str, schema) -> DataFrame:
    """Read CSV written by :func:`write_csv`: quoted empty fields come back as
    empty strings, empty fields as null."""
    df = spark.read.options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK).schema(schema).csv(path)
    return df.select(*[
        F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.simpleString() == "string" else F.col(f.name)
        for f in df.schema.fields
    ])
