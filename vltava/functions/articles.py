"""The article record and tolerant decoding of article JSON.

An article has six fields: title, content, category, image_count, date_published and comments. Messages on the
article topic and lines of article JSON Lines files are decoded with the same rules:

* a message counts only when it parses as a single JSON object; null, empty, truncated, array and scalar
  payloads do not;
* string fields take the field's string, null when missing or null;
* integer fields take a JSON integer, or a string of decimal digits optionally padded by spaces; anything
  else (``n/a``, a fraction, a boolean, a nested value) is null;
* extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARTICLE_FIELDS = ("title", "content", "category", "image_count", "date_published", "comments")

ARTICLE_SCHEMA = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("image_count", T.IntegerType()),
        T.StructField("date_published", T.StringType()),
        T.StructField("comments", T.IntegerType()),
    ]
)

CORRUPT = "_corrupt_record"

# Every field read as text: Spark keeps the JSON text of numbers and nested values for string fields, so one
# parse yields both validity (via the corrupt-record field) and the raw value of the integer fields.
_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ARTICLE_FIELDS] + [T.StructField(CORRUPT, T.StringType())]
)
# Integer fields read as integers: a JSON integer parses, a JSON string does not (used for negative values).
_INT_SCHEMA = T.StructType([T.StructField("image_count", T.IntegerType()), T.StructField("comments", T.IntegerType())])

DIGITS_PADDED = r"^ *[0-9]+ *\z"
NEGATIVE = r"^-[0-9]+\z"
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_OPTIONS = {**_STRICT, "columnNameOfCorruptRecord": CORRUPT}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_article_json(value) -> Column:
    """Struct of the raw parse: six text fields plus ``_corrupt_record``; null for input that is not one value.

    The parser stops after the first value, so the text is also read as the first element of an array of two: anything
    after the value breaks the array or adds elements.
    """
    v = _col(value)
    pair = F.from_json(F.concat(F.lit("["), v, F.lit(",0]")), "array<string>", _STRICT)
    return F.when((F.size(pair) == 2) & (F.get(pair, F.lit(1)) == "0"), F.from_json(v, _TEXT_SCHEMA, _OPTIONS))


def is_json_object(parsed: Column) -> Column:
    """True when the raw parse holds one JSON object."""
    return parsed.isNotNull() & parsed.getField(CORRUPT).isNull()


def _integer_field(value: Column, parsed: Column, name: str) -> Column:
    # The text parse keeps a JSON number's own text, so a JSON integer and a quoted string of padded digits both
    # arrive as digits and are cast after trimming (try_cast keeps values beyond INT null). Only a leading minus
    # is ambiguous between a JSON integer (valid) and a quoted string (not digits), so only those rows are parsed
    # a second time, with the field typed as an integer.
    text = parsed.getField(name)
    from_digits = F.when(text.rlike(DIGITS_PADDED), F.trim(text).try_cast("int"))
    negative = F.when(
        text.rlike(NEGATIVE), F.from_json(value, _INT_SCHEMA, _STRICT).getField(name)
    )
    return F.coalesce(from_digits, negative)


def article_columns(value, parsed: Column | None = None) -> list[Column]:
    """The six typed article columns decoded from a JSON text column."""
    v = _col(value)
    p = parse_article_json(v) if parsed is None else parsed
    cols = []
    for name in ARTICLE_FIELDS:
        if name in ("image_count", "comments"):
            cols.append(_integer_field(v, p, name).alias(name))
        else:
            cols.append(p.getField(name).alias(name))
    return cols
