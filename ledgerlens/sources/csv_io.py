"""CSV folders: written with a header, read back by header name.

Spark binds an explicit CSV schema by position. Files written by other tools
may order their columns differently, so reading here takes every column as
text, binds it by the header name and casts it to the requested type. Cells
that hold one of the given missing-value tokens become null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Quoted cells may hold line breaks. An unquoted empty cell is read as the null value, which no
# cell holds, and so differs from "".
READ_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "nullValue": "\u0000null", "emptyValue": ""}

MISSING_TOKENS = ["NA", "N/A", "NaN", "null", "None", ""]


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV folder with one header line per file, replacing earlier output.

    Nulls become empty cells and empty texts ``""``; white space is kept.
    """
    (
        df.write.mode("overwrite").options(header=True, nullValue="", emptyValue='""', escape='"')
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    )


def read_csv_by_header(
    spark: SparkSession, path: str, schema: T.StructType | None = None, null_tokens: tuple[str, ...] = ()
) -> DataFrame:
    """Read a CSV folder with a header, binding columns by name and casting to ``schema``.

    Empty unquoted cells are null; ``null_tokens`` (for example
    ``MISSING_TOKENS``) lists further cell texts to read as null. Without a
    schema the column types are inferred from the data (one extra pass).
    """
    if schema is None:
        schema = spark.read.options(inferSchema=True, **READ_OPTIONS).csv(path).schema
    text = spark.read.options(inferSchema=False, **READ_OPTIONS).csv(path)
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"CSV header lacks columns: {missing}")
    cols = []
    for f in schema.fields:
        raw = F.col(f"`{f.name}`")
        if null_tokens:
            raw = F.when(~raw.isin(list(null_tokens)), raw)
        if isinstance(f.dataType, T.StringType):
            cols.append(raw.alias(f.name))
        else:
            cols.append(raw.try_cast(f.dataType).alias(f.name))
    return text.select(*cols)
