"""Small helpers the operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space as the text contracts of this package read it: space, tab to carriage return.
WHITE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each lengthened until no column of ``df`` bears it."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def without_rows(docs: DataFrame, row: Column, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id, null or not, and hash ``row`` are in
    ``gone`` (gone_id, gone_row)."""
    gone = gone.distinct()
    same = docs["doc_id"].eqNullSafe(gone["gone_id"]) & (row == gone["gone_row"])
    return docs.join(gone, same, "left_anti")


def ascii_lower(text: Column) -> Column:
    """Lower-cases A to Z only."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text; none for a null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
