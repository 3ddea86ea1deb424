"""Column codecs for rating messages and dump lines.

All of them are built from Spark's own expressions, so they run inside
whole-stage code generation with no Python in the hot path.

* Message bodies are parsed once into a VARIANT, whose per-field type
  (integer, decimal, double, string, null) decides what is accepted.
* Dump lines are split with ``substring_index`` around the first and the
  last two commas; titles keep their unescaped inner quotes and commas.
* Encoders print numbers in the shortest form that reads back to the same
  double, and double the quotes inside a CSV title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATING_FIELDS = ("movie_id", "title", "rating", "old_rating")
DEMO_FIELDS = ("movie_name", "review_score")

_INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_PLAIN_INTEGER = r"^-?[0-9]+$"
_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
_LABEL_DIGITS = r"([0-9]{14})\.csv$"
_LABEL_FORMAT = "yyyyMMddHHmmss"


# --------------------------------------------------------------------------
# JSON message bodies
# --------------------------------------------------------------------------


def _vtype(v: Column, field: str) -> Column:
    """Type name of one top-level field of a parsed body; NULL when absent."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def _vget(v: Column, field: str, type_name: str) -> Column:
    return F.try_variant_get(v, f"$.{field}", type_name)


def _is_numeric(t: Column) -> Column:
    return t.isin(*_INT_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def _t(field: str) -> Column:
    return F.col(f"_t_{field}")


def _decode_id(v: Column) -> Column:
    t = _t("movie_id")
    as_dec = _vget(v, "movie_id", "decimal(38,10)")
    as_text = _vget(v, "movie_id", "string")
    whole = F.when(as_dec == F.floor(as_dec), as_dec.try_cast(T.LongType()))
    return (
        F.when(t.isin(*_INT_TYPES), _vget(v, "movie_id", "bigint"))
        .when(_is_numeric(t), whole)
        .when((t == "STRING") & as_text.rlike(_INTEGER_TEXT), as_text.try_cast(T.LongType()))
    )


def _decode_number(v: Column, field: str) -> Column:
    t = _t(field)
    as_text = _vget(v, field, "string")
    return F.when(_is_numeric(t), _vget(v, field, "double")).when(
        (t == "STRING") & as_text.rlike(_DECIMAL_TEXT), as_text.try_cast(T.DoubleType())
    )


def decode_records(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the decoded rating fields and a ``reason`` to raw topic records.

    ``reason`` is NULL when the body is a valid rating: a JSON object with
    ``movie_id`` (integer, whole number, or integer text fitting 64 bits),
    ``title`` (a string, kept as unescaped), and ``rating`` and
    ``old_rating`` (numbers or decimal text; NaN and infinities fail).
    Extra fields, key order and spacing do not matter.  Otherwise it names
    the first failed check.

    Each body is parsed once and each field's type read once.  The decoded
    struct leaves through a generator (``inline``), which a later filter on
    ``reason`` cannot be pushed through, so the optimizer never copies the
    decoding into the filter condition.
    """
    v = F.col("_body")
    # The parser stops after the first value, so the body is read as an array's
    # first element: text after it then breaks the array or adds elements.
    framed = F.try_parse_json(F.concat(F.lit("["), F.col(value_col), F.lit(",7]")))
    alone = (F.try_variant_get("_framed", "$[1]", "int") == 7) & F.try_variant_get("_framed", "$[2]", "variant").isNull()
    parsed = (
        records.withColumn("_framed", framed)
        .withColumn("_body", F.when(alone, F.try_variant_get("_framed", "$[0]", "variant")))
        .drop("_framed")
    )
    typed = parsed.select(
        "*",
        F.schema_of_variant(v).alias("_t_body"),
        *[_vtype(v, f).alias(f"_t_{f}") for f in RATING_FIELDS + ("movie_name",)],
    )
    movie_id = _decode_id(v)
    title = F.when(_t("title") == "STRING", _vget(v, "title", "string"))
    rating = _decode_number(v, "rating")
    old_rating = _decode_number(v, "old_rating")

    def present(f: str) -> Column:
        return _t(f).isNotNull()

    def non_null(f: str) -> Column:
        return present(f) & (_t(f) != "VOID")

    all_present = present("movie_id") & present("title") & present("rating") & present("old_rating")
    all_non_null = non_null("movie_id") & non_null("title") & non_null("rating") & non_null("old_rating")
    reason = (
        F.when(F.col(value_col).isNull(), F.lit("tombstone"))
        .when(v.isNull(), F.lit("not_json"))
        .when(~_t("body").startswith("OBJECT"), F.lit("not_object"))
        .when(present("movie_name") & ~all_present, F.lit("demo_message"))
        .when(~all_present, F.lit("missing_field"))
        .when(~all_non_null, F.lit("null_field"))
        .when(movie_id.isNull(), F.lit("bad_movie_id"))
        .when(title.isNull(), F.lit("bad_title"))
        .when(~_finite(rating), F.lit("bad_rating"))
        .when(~_finite(old_rating), F.lit("bad_old_rating"))
    )
    fields = F.struct(
        movie_id.alias("movie_id"),
        title.alias("title"),
        F.when(_finite(rating), rating).alias("rating"),
        F.when(_finite(old_rating), old_rating).alias("old_rating"),
        reason.alias("reason"),
    )
    keep = [c for c in records.columns]
    return typed.select(*keep, F.inline(F.array(fields)))


# --------------------------------------------------------------------------
# Dump lines
# --------------------------------------------------------------------------


def parse_dump_line(line: Column) -> Column:
    """Parse one dump line ``movie_id,"title",rating,old_rating``.

    Returns a struct of ``movie_id``, ``title``, ``rating``, ``rating_old``
    and ``valid``.  A line is valid when it has at least three commas, the
    text before the first comma is an integer fitting 64 bits, the texts
    after the last two commas are plain decimals, and the text in between is
    at least two characters long and starts and ends with a double quote.
    The title is that text without its outer quotes, otherwise verbatim, so
    unescaped inner quotes and commas survive.
    """
    commas = F.length(line) - F.length(F.regexp_replace(line, ",", ""))
    head = F.substring_index(line, ",", 1)
    tail2 = F.substring_index(line, ",", -2)
    last = F.substring_index(line, ",", -1)
    second_last = F.substring_index(tail2, ",", 1)
    mid_len = F.length(line) - F.length(head) - F.length(tail2) - F.lit(2)
    middle = F.substring(line, F.length(head) + F.lit(2), mid_len)
    movie_id = head.try_cast(T.LongType())
    valid = (
        (commas >= 3)
        & head.rlike(_PLAIN_INTEGER)
        & movie_id.isNotNull()
        & second_last.rlike(_PLAIN_DECIMAL)
        & last.rlike(_PLAIN_DECIMAL)
        & (mid_len >= 2)
        & middle.startswith('"')
        & middle.endswith('"')
    )
    return F.struct(
        F.when(valid, movie_id).alias("movie_id"),
        F.when(valid, F.substring(middle, 2, mid_len - 2)).alias("title"),
        F.when(valid, second_last.cast(T.DoubleType())).alias("rating"),
        F.when(valid, last.cast(T.DoubleType())).alias("rating_old"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def format_double(x: Column) -> Column:
    """Shortest decimal text that reads back to the same double, never in
    exponent form and always with a fractional digit (4.0, 3.87, -1.0)."""
    plain = x.cast(T.StringType())
    # Scientific form is "[-]d.dddE[-]k": shift the point k places by hand.
    mantissa = F.substring_index(plain, "E", 1)
    exponent = F.substring_index(plain, "E", -1).cast(T.IntegerType())
    sign = F.when(mantissa.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(mantissa, r"[-.]", "")
    n = F.length(digits)
    big = F.when(
        n <= exponent + 1, F.concat(F.rpad(digits, exponent + 1, "0"), F.lit(".0"))
    ).otherwise(F.concat(F.substring(digits, 1, exponent + 1), F.lit("."), F.substring(digits, exponent + 2, n)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), F.regexp_replace(digits, "0+$", ""))
    expanded = F.concat(sign, F.when(exponent >= 0, big).otherwise(small))
    return F.when(plain.contains("E"), expanded).otherwise(plain)


def encode_dump_line(movie_id: Column, title: Column, rating: Column, old_rating: Column) -> Column:
    """One dump CSV line: the title always quoted, inner quotes doubled."""
    return F.concat(
        movie_id.cast(T.StringType()),
        F.lit(',"'),
        F.replace(title, F.lit('"'), F.lit('""')),
        F.lit('",'),
        format_double(rating),
        F.lit(","),
        format_double(old_rating),
    )


def encode_rating_json(movie_id: Column, title: Column, rating: Column, old_rating: Column) -> Column:
    """A flat JSON rating message; decimals are sent as doubles so 3.5 never
    prints as 3.50."""
    return F.to_json(
        F.struct(
            rating.cast(T.DoubleType()).alias("rating"),
            old_rating.cast(T.DoubleType()).alias("old_rating"),
            movie_id.cast(T.LongType()).alias("movie_id"),
            title.alias("title"),
        ),
        {"ignoreNullFields": "false"},
    )


def label_time(path: Column) -> Column:
    """Write time encoded in a dump file name: the 14 digits ``yyyyMMddHHmmss``
    just before ``.csv``, read as UTC; NULL when absent or not a valid time."""
    digits = F.regexp_extract(path, _LABEL_DIGITS, 1)
    return F.when(digits != "", F.try_to_timestamp(F.concat(digits, F.lit("+0000")), F.lit(_LABEL_FORMAT + "XX")))


def batch_label(ts: Column) -> Column:
    """Format a time as the ``yyyyMMddHHmmss`` label used in dump file names."""
    return F.date_format(ts, _LABEL_FORMAT)


def quantize_score(x: Column, lo: float = 0.0, hi: float = 5.0) -> Column:
    """Clamp a score to ``[lo, hi]`` and round it up to a whole star.

    NULL and NaN give NULL (a bare clamp would turn NaN into ``hi``).
    """
    clamped = F.greatest(F.least(x, F.lit(hi)), F.lit(lo))
    return F.when(x.isNull() | F.isnan(x), F.lit(None).cast(T.DoubleType())).otherwise(
        F.ceil(clamped).cast(T.DoubleType())
    )
