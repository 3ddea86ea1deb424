"""Seed files: CSV exports of the catalog and the ranks, as a database is first filled.

The files come as one row per record, ``(seed_file, line_no, line)``; record 1 of a
file is its header.  No CSV reader fits their dialect, in which a quote that stands
neither doubled nor before a comma is text, and ``NULL`` without quotes is null.
So records are cut by one regular expression, read from the left, and every value
is checked against its column before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank import schemas

CATALOG_FILE = "movie_catalog.csv"
RANKS_FILE = "movie_ranks.csv"

#: A comma and the field after it: quoted up to a lone quote before a comma or the end, or else up to the next comma.
_FIELD = r'\G,(?:"(?:[^"]++|""|"(?![",]|\z))*+"(?=,|\z)|(?!")[^,]*+)'
_INTEGER = r"^-?[0-9]+(\.0+)?$"
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"


def _value(fields: Column, i: int) -> Column:
    """Text of field ``i`` without its quotes; NULL for a bare ``NULL``."""
    raw = F.substr(F.get(fields, F.lit(i)), F.lit(2))
    inner = F.replace(F.substr(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return F.when(raw.startswith('"'), inner).when(raw != "NULL", raw)


def _typed(text: Column, kind: T.DataType) -> Column:
    """The text as a value of its column, or NULL if it is none."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.DecimalType):
        # The third decimal alone decides which way the second is rounded.
        digits = F.regexp_extract(text, r"^-?[0-9]+(\.[0-9]{1,3})?", 0).try_cast(T.DecimalType(38, 3))
        return F.when(text.rlike(_DECIMAL), F.round(digits, kind.scale).try_cast(kind))
    return F.when(text.rlike(_INTEGER), F.substring_index(text, ".", 1).try_cast(kind))


def parse_records(lines: DataFrame, file_name: str, schema: T.StructType) -> DataFrame:
    """Records of all files of one name, with the columns of ``schema`` and a ``reason``.

    ``reason`` is NULL for a good record, and else names its first fault:
    ``unclosed_quote``, ``field_count``, ``null_movie_id`` or ``bad_<column>``.
    Headers are left out, and rows with the same file and number are one record.
    """
    records = lines.where(F.col("seed_file").endswith(file_name) & (F.col("line_no") > 1)).dropDuplicates(["seed_file", "line_no"])
    fields = F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(_FIELD), F.lit(0))
    cut = records.select("seed_file", "line_no", "line", fields.alias("_f"))
    texts = cut.select("*", *[_value(F.col("_f"), i).alias(f"_{f.name}") for i, f in enumerate(schema)])
    typed = texts.select("*", *[_typed(F.col(f"_{f.name}"), f.dataType).alias(f.name) for f in schema])
    whole = F.length(F.array_join("_f", "")) == F.length("line") + 1
    reason = (
        F.when(~whole, F.lit("unclosed_quote"))
        .when(F.size("_f") != len(schema), F.lit("field_count"))
        .when(F.col("_movie_id").isNull(), F.lit("null_movie_id"))
    )
    for f in schema:
        reason = reason.when(F.col(f"_{f.name}").isNotNull() & F.col(f.name).isNull(), F.lit(f"bad_{f.name}"))
    return typed.select("seed_file", "line_no", "line", reason.alias("reason"), *schema.names)


def typed_rows(parsed: DataFrame, schema: T.StructType) -> DataFrame:
    """Good records as typed rows."""
    return parsed.where(F.col("reason").isNull()).select(*schema.names)


def rejected(parsed: DataFrame) -> DataFrame:
    """Faulty records with their raw text and a reason."""
    return parsed.where(F.col("reason").isNotNull()).select("seed_file", "line_no", "line", "reason")


def parse_catalog(lines: DataFrame) -> DataFrame:
    return parse_records(lines, CATALOG_FILE, schemas.CATALOG)


def parse_ranks(lines: DataFrame) -> DataFrame:
    return parse_records(lines, RANKS_FILE, schemas.RANKS)
