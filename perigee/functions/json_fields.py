"""Column expressions over parsed feed documents (VARIANT values).

A feed document is parsed once into a VARIANT. VARIANT keeps the difference
between a key that is absent (``variant_get`` gives SQL NULL) and a key that
holds JSON ``null`` (``is_variant_null`` is true). The loader's defaults apply
to absent keys only, so every accessor here keeps the two apart. A path below a
JSON ``null`` parent reads as absent; validation checks the parents itself.

All expressions are built-in Spark functions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode White_Space plus the four
# information separators U+001C..U+001F.
WHITESPACE_CHARS = (
    "\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
STRIP_PATTERN = f"\\A[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+\\z"

# A decimal numeral: optional sign, digits with an optional fraction, optional
# exponent. NaN, infinity, hex and type suffixes are not numerals.
NUMERAL_PATTERN = "\\A[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"

# Dates in the feed are ISO calendar dates, YYYY-MM-DD.
ISO_DATE_PATTERN = "\\A[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"

# Literals for numbers that are not finite, which feeds write though JSON has none. The match
# starts where the last one ended and passes over strings whole, so text inside them stays.
NON_FINITE_PATTERN = (
    r'(?s)\G(?<before>(?:[^"NI-]++|"(?:[^"\\]++|\\.)*+"|-(?=[0-9]))*+)'
    r"(?<![0-9A-Za-z.+-])(?:NaN|-?Infinity)(?![0-9A-Za-z.+-])"
)
# What they are read as: a number too large for any type, hence infinite.
NON_FINITE_NUMBER = "1e999"

# Closes the array in which a body is parsed.
END_MARK = "end of body"

# Bodies below this many bytes always fit a VARIANT, which takes a few times the text at most.
ALWAYS_FITS = 8 * 1024 * 1024


def parse_document(body: Column) -> Column:
    """Parse a response body into a VARIANT; NULL unless it is exactly one JSON value.

    ``try_parse_json`` stops after the first complete value, so the body is
    parsed as the first element of an array that ends with a mark. Text after
    the value closes the array early or adds elements: then the mark is not
    the second and last element. The array is bound once, so a body is parsed once.

    The literals NaN, Infinity and -Infinity are accepted as numbers that are not
    numeric: each is read as an infinite one.

    A valid document too large for a VARIANT stops the job with its size; it never
    passes as text that is not JSON.
    """
    finite = F.when(body.contains("NaN") | body.contains("Infinity"), F.regexp_replace(body, NON_FINITE_PATTERN, "${before}" + NON_FINITE_NUMBER))
    text = F.concat(F.lit("["), F.coalesce(finite, body), F.lit(f',"{END_MARK}"]'))
    wrapped = F.try_parse_json(text)
    too_large = (F.octet_length(body) >= ALWAYS_FITS) & (F.get_json_object(text, "$[1]") == END_MARK)
    message = F.concat(F.lit("a JSON document is too large to load: "), F.octet_length(body).cast("string"), F.lit(" bytes"))
    whole = F.transform(F.array(F.try_variant_get(wrapped, "$", "array<variant>")), lambda items: F.when(
        (F.size(items) == 2) & (F.try_variant_get(F.get(items, F.lit(1)), "$", "string") == END_MARK), F.get(items, F.lit(0)))
        .when(items.isNull() & too_large, F.raise_error(message).cast("variant")))
    return F.get(whole, F.lit(0))


def field(node: Column, path: str) -> Column:
    """The VARIANT at ``path`` (dot-separated keys) below ``node``; SQL NULL if absent."""
    return F.variant_get(node, f"$.{path}", "variant")


def is_null(value: Column) -> Column:
    """True if ``value`` holds JSON null (false when absent)."""
    return F.is_variant_null(value)


def as_text(value: Column) -> Column:
    """Text of a scalar: a string as written, a number in its exact form."""
    return F.try_variant_get(value, "$", "string")


def as_list(value: Column, key: str | None = None) -> Column:
    """The elements of a JSON array, or of the one at ``key``; NULL if absent, null or not an array."""
    return F.try_variant_get(value, f"$.{key}" if key else "$", "array<variant>")


def as_map(value: Column, key: str | None = None) -> Column:
    """The members of a JSON object, or of the one at ``key``, as a map; NULL if absent, null or not an object."""
    return F.try_variant_get(value, f"$.{key}" if key else "$", "map<string,variant>")


def numeral_text(value: Column, strip_commas: bool = False) -> Column:
    text = as_text(value)
    return F.regexp_replace(text, ",", "") if strip_commas else text


def is_numeric(value: Column, strip_commas: bool = False) -> Column:
    """True if a present value is a JSON number or a string holding a numeral."""
    return numeral_text(value, strip_commas).rlike(NUMERAL_PATTERN)


def bad_number(value: Column, strip_commas: bool = False) -> Column:
    """A present value that is null or not numeric; absent values are never bad."""
    return F.coalesce(
        value.isNotNull() & (is_null(value) | ~is_numeric(value, strip_commas)),
        F.lit(False),
    )


def to_number(value: Column, strip_commas: bool = False, absent: float | None = 0.0) -> Column:
    """A double from a number or numeric string; ``absent`` when the key is missing.

    JSON null and non-numeric text give NULL.
    """
    text = numeral_text(value, strip_commas)
    number = F.when(text.rlike(NUMERAL_PATTERN), text.cast("double"))
    if absent is None:
        return number
    return F.when(value.isNull(), F.lit(absent)).otherwise(number)


def date_text_ok(text: Column) -> Column:
    """True if ``text`` is a real calendar date written YYYY-MM-DD."""
    return text.rlike(ISO_DATE_PATTERN) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()


def bad_date(value: Column) -> Column:
    """A date that is present, not null, not empty and not a real YYYY-MM-DD date."""
    text = as_text(value)
    ok = value.isNull() | is_null(value) | (text == "") | F.coalesce(date_text_ok(text), F.lit(False))
    return ~F.coalesce(ok, F.lit(False))


def to_date(value: Column) -> Column:
    """The approach date; absent, null, empty or invalid give NULL."""
    text = as_text(value)
    return F.when(date_text_ok(text), F.try_to_date(text, "yyyy-MM-dd"))


def strip(text: Column) -> Column:
    """Remove leading and trailing white space, as Python's ``str.strip()`` does."""
    return F.regexp_replace(text, STRIP_PATTERN, "")


def text_or(value: Column, absent: str | None) -> Column:
    """Text of a value; ``absent`` when the key is missing, NULL for JSON null."""
    if absent is None:
        return as_text(value)
    return F.when(value.isNull(), F.lit(absent)).otherwise(as_text(value))


def flag_or(value: Column, absent: bool) -> Column:
    """A boolean; ``absent`` when the key is missing, NULL for JSON null."""
    return F.when(value.isNull(), F.lit(absent)).otherwise(F.try_variant_get(value, "$", "boolean"))
