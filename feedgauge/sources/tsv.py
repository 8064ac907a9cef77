r"""Lossless TSV reading and writing.

The dialect matches the archived extracts: a header row, no quoting, ``\N`` for null and
backslash escapes in strings. Each row is a single line, so large files are splittable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedgauge.sources import storage

NULL_TEXT = r"\N"

# Escape sequences for characters that are not allowed in a field. Backslashes are escaped by doubling.
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\0": r"\0"}

_TSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "quote": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_tsv(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite ``<name>.tsv`` in ``folder`` with ``df``, then read it back and return the result."""
    path = storage.join(folder, f"{name}.tsv")
    encoded_df = df.select(*[_encode(field).alias(field.name) for field in df.schema])
    encoded_df.write.options(**_TSV_OPTIONS, emptyValue="").csv(path, "overwrite")
    return read_tsv(df.sparkSession, path, df.schema)


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read TSV files, failing if a header does not match ``schema``."""
    string_schema = StructType(
        [StructField(field.name, StringType()) for field in schema]
    )
    reader = spark.read.schema(string_schema).options(
        **_TSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path).select(
        *[_decode(field).alias(field.name) for field in schema]
    )


def _encode(field: StructField) -> Column:
    text = F.col(field.name).cast("string")
    if isinstance(field.dataType, StringType):
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for character, escape in _ESCAPES.items():
            text = F.replace(text, F.lit(character), F.lit(escape))
    return F.coalesce(text, F.lit(NULL_TEXT))


def _decode(field: StructField) -> Column:
    # The CSV reader returns null for an empty field, while actual nulls are encoded as NULL_TEXT.
    text = F.nullif(F.coalesce(field.name, F.lit("")), F.lit(NULL_TEXT))
    if not isinstance(field.dataType, StringType):
        return F.nullif(text, F.lit("")).cast(field.dataType)
    # Split on doubled backslashes first so an escaped backslash followed by "t" is not decoded as a tab.
    segments = F.transform(F.split(text, r"\\\\"), _unescape)
    return F.when(text.contains("\\"), F.array_join(segments, "\\")).otherwise(text)


def _unescape(piece: Column) -> Column:
    for character, escape in _ESCAPES.items():
        piece = F.replace(piece, F.lit(escape), F.lit(character))
    return piece
