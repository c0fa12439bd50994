"""File sources and sinks: JSON archives, CSV logs and exports, the postal register."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from postflow.schemas import POSTAL_REGISTER_COLUMNS

BOM = "﻿"

# CSV settings that keep text exactly: quoted multi-line fields and no trimming. Null is
# written as an empty field and '' as a quoted empty field ("").
CSV_EXACT = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "quoteAll": "false",
}

# Reading back: an unquoted empty field is null and "" is ''. The null token is a
# character that never occurs in text, so '' is not mistaken for null.
CSV_READ = {**CSV_EXACT, "emptyValue": "", "nullValue": "\u0000"}


def _missing(e: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e)


def read_json_archive(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON records read with an explicit schema; an absent path is an empty table."""
    try:
        return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
    except AnalysisException as e:
        if _missing(e):
            return spark.createDataFrame([], schema)
        raise


def write_json_snapshot(df: DataFrame, path: str) -> None:
    """Write a JSON dataset to a new ``path`` (a newer snapshot gets a newer path, so no
    data is ever deleted); nulls are written, non-ASCII text kept as is."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def append_csv(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Append rows in a fixed column order; every part file carries the header."""
    df.select(*columns).write.mode("append").options(**CSV_EXACT).csv(path)


def read_csv_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV log written by :func:`append_csv` with an explicit schema."""
    return spark.read.schema(schema).options(**CSV_READ).option("enforceSchema", "true").csv(path)


def write_csv_snapshot(df: DataFrame, path: str, header: Sequence[str], sep: str = ",", bom: bool = False) -> None:
    """Write a CSV dataset with the given header names to a new ``path`` (each export is a
    new folder); with ``bom`` the first header name is preceded by U+FEFF, so spreadsheet
    tools read the file as UTF-8."""
    names = list(header)
    if bom:
        names[0] = BOM + names[0]
    out = df.toDF(*names)
    out.write.mode("errorifexists").options(**CSV_EXACT).option("sep", sep).csv(path)


def read_csv_snapshot(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Read a CSV export, dropping a leading byte-order mark from the header."""
    return spark.read.schema(schema).options(**CSV_READ).option("sep", sep).option("enforceSchema", "true").csv(path)


def write_postal_register_text(df: DataFrame, path: str) -> None:
    """Write register lines as headerless ``;``-separated ISO-8859-1 text; null is empty."""
    line = F.concat_ws(";", *[F.coalesce(F.col(c), F.lit("")) for c in POSTAL_REGISTER_COLUMNS])
    (
        df.select(line.alias("value"))
        .write.mode("errorifexists")
        .option("encoding", "ISO-8859-1")
        .option("sep", "\u0001")
        .option("quote", "\u0000")
        .option("escapeQuotes", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("header", "false")
        .csv(path)
    )


def read_postal_register(spark: SparkSession, path: str) -> DataFrame:
    """Read the headerless ``;``-separated ISO-8859-1 register as its 17 string columns.
    An empty field is null; every other value is kept exactly (no NA tokens, no trim)."""
    schema = ", ".join(f"{c} string" for c in POSTAL_REGISTER_COLUMNS)
    return (
        spark.read.schema(schema)
        .option("sep", ";")
        .option("header", "false")
        .option("encoding", "ISO-8859-1")
        .option("quote", "\u0000")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_first_available(
    spark: SparkSession, candidates: Sequence[tuple[str, Callable[[SparkSession, str], DataFrame]]]
) -> DataFrame:
    """Read the first candidate ``(path, reader)`` whose path exists, in list order."""
    for path, reader in candidates:
        try:
            df = reader(spark, path)
            df.schema  # resolves the relation, so a missing path fails here
            return df
        except AnalysisException as e:
            if _missing(e):
                continue
            raise
    raise FileNotFoundError("none of the candidate datasets exists: " + ", ".join(p for p, _ in candidates))
