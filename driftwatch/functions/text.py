"""Column functions for turning raw message bytes into typed values.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole-text integer: optional sign, then ASCII digits only. \A and \z anchor the
# whole string (Java's $ would also accept a trailing newline).
STRICT_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1

# Variant type names that schema_of_variant reports for JSON integer literals.
_VARIANT_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(value: Column | str) -> Column:
    """Bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def is_utf8(value: Column | str) -> Column:
    """True when the bytes are valid UTF-8 (null for null input)."""
    return F.is_valid_utf8(_col(value).cast("string"))


def strict_int(text: Column | str, bits: int = 32) -> Column:
    """Parse text as a whole-string integer of the given width, else null.

    Accepts an optional '+' or '-' and ASCII digits (leading zeros allowed);
    rejects padding, decimals, newlines, full-width digits and overflow.
    """
    t = _col(text)
    target = "int" if bits == 32 else "bigint"
    return F.when(t.rlike(STRICT_INTEGER_PATTERN), t.try_cast(target))


# Strict JSON: double quotes only, no NaN/Infinity, no leading zeros, no
# unquoted names or control characters, no backslash-escaping of arbitrary characters.
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}


# Field of the closing element that :func:`_parse_wrapped` adds.
_END = "_end"

# Everything before the next JSON number (other characters, and strings as a whole), then that number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# A number that a parser may write back differently: a fraction, an exponent, a negative zero or more than 18 digits.
_UNSTABLE_NUMBER = r":\s*(?:-?[0-9]+[.eE]|-0|-?[0-9]{19})"


def _end_mark(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _parse_wrapped(text: Column | str, names: list[str], field_type: T.DataType) -> Column:
    schema = T.ArrayType(T.StructType([T.StructField(n, field_type) for n in [*names, _END]]))
    closing = F.concat(F.lit(f',{{"{_END}":"'), _end_mark(_col(text)), F.lit('"}]'))
    return F.from_json(F.concat(F.lit("["), _col(text), closing), schema, _STRICT_JSON)


def json_objects(text: Column | str, names: list[str]) -> Column:
    """Parse ``text`` as JSON objects with the named fields as variants, followed by a closing element.

    Bare scalars, arrays and broken text fail to parse. :func:`single_object` takes the object where there
    is exactly one. A field absent from the object is a SQL null and a JSON null is a
    variant null. Project this column once and read it twice, rather than
    calling it twice, so each record is parsed once.
    """
    return _parse_wrapped(text, names, T.VariantType())


def json_text_objects(text: Column | str, names: list[str]) -> Column:
    """Like :func:`json_objects` but every field read as text.

    A JSON string gives its contents, an object or array its compact JSON, null or absent gives null.
    Numbers are as the parser writes them; :func:`json_literals` has them as they stand in the text.
    """
    return _parse_wrapped(text, names, T.StringType())


def single_object(objects: Column, text: Column | str) -> Column:
    """The one object that ``text`` consists of, else null.

    The closing element holds a hash of the text. A text that closes the array early, whatever follows, loses that
    element and can't hold its own hash in its place.
    """
    whole = (F.size(objects) == 2) & (F.get(objects, 1)[_END].cast("string") == _end_mark(_col(text)))
    return F.when(whole, F.get(objects, 0))


# Field text that may stem from an array, a boolean or a number that a parser writes back differently.
_AMBIGUOUS_TEXT = r"\A(?:[\[-]|(?:true|false)\z|[0-9]+[.eE]|[0-9]{19})"


def flat_object_texts(text: Column | str, names: list[str]) -> Column:
    """The named fields of a JSON object without nested objects or escapes, each as text; null for any other text.

    Such an object has one pair of braces, at its ends, so nothing can follow it. This costs a fraction of
    :func:`json_objects`. A text does not tell a string from a number; see :func:`is_plain_text`.
    """
    text = _col(text)
    flat = text.startswith("{") & (F.locate("{", text, 2) == 0) & (F.locate("}", text) == F.length(text)) & ~text.contains("\\")
    return F.from_json(F.when(flat, text), T.StructType([T.StructField(n, T.StringType()) for n in names]), _STRICT_JSON)


def is_plain_text(field: Column) -> Column:
    """True where a field read as text can only be a JSON string or a number kept as it was written."""
    return F.coalesce(~field.rlike(_AMBIGUOUS_TEXT), F.lit(False))


def has_unstable_number(text: Column | str) -> Column:
    """True where a field may hold a number whose literal text a parser does not keep, such as 1.50 or 1e2."""
    return _col(text).rlike(_UNSTABLE_NUMBER)


def json_literals(text: Column | str, names: list[str]) -> Column:
    """The named fields of a JSON object as text, numbers exactly as they are written there.

    Every number is put in quotes before parsing, also those inside objects and arrays. It costs a second parse, so
    guard it with :func:`has_unstable_number`.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return F.from_json(F.regexp_replace(_col(text), _NEXT_NUMBER, '$1"$2"'), schema, _STRICT_JSON)


# A JSON string: what stands between its quotes.
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def json_field_types(text: Column | str) -> Column:
    """Every field of a JSON object as (field, json_type), each pair once; null unless the text is one object.

    Types are 'string', 'number', 'boolean', 'null', 'object' and 'array'. Only the top level counts. Before parsing, each
    string gets a leading ``s``, so that the first character of a value tells its type: no value has to be understood.
    """
    text = _col(text)
    marked = F.regexp_replace(text, _JSON_STRING, '"s$1"')
    closing = F.concat(F.lit(',{"'), _end_mark(text), F.lit('":0}]'))
    objects = F.from_json(F.concat(F.lit("["), marked, closing), "array<map<string,string>>", _STRICT_JSON)
    whole = (F.size(objects) == 2) & F.array_contains(F.map_keys(F.get(objects, 1)), _end_mark(text))

    def type_of(value: Column) -> Column:
        first = F.substring(value, 1, 1)
        return (
            F.when(value.isNull(), "null")
            .when(first == "s", "string")
            .when(first == "{", "object")
            .when(first == "[", "array")
            .when(first.isin("t", "f"), "boolean")
            .otherwise("number")
        )

    fields = F.transform(
        F.map_entries(F.get(objects, 0)),
        lambda e: F.struct(F.substring(e["key"], 2, 1 << 30).alias("field"), type_of(e["value"]).alias("json_type")),
    )
    return F.when(whole, F.array_distinct(fields))


# A member of a JSON object whose value is a string without escapes or an integer, right after the member before it.
_SIMPLE_MEMBER = (
    r'\G(?<name>[^"\\]*+"[^"\\\x00-\x1F]*+"[ \t\r\n]*+:[ \t\r\n]*+)'
    r'(?:(?<open>")[^"\\\x00-\x1F]*+(?<close>")|(?:0|-?[1-9][0-9]*+)(?=[ \t\r\n]*+[,}]))'
)


def json_shape(text: Column | str) -> Column:
    """JSON text with 0 in place of simple values: strings become "0" and integers 0, up to the first value that is neither.

    Objects of one format share one shape, which has the same fields, types and faults as the text itself.
    """
    return F.regexp_replace(_col(text), _SIMPLE_MEMBER, "${name}${open}0${close}")


def variant_kind(v: Column) -> Column:
    """The JSON kind of a variant: 'null', 'string', 'integer', 'number', 'boolean', 'object', 'array'.

    Null input (an absent field) gives SQL null.
    """
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(s == "VOID", "null")
        .when(s == "STRING", "string")
        .when(s.isin(*_VARIANT_INTEGER_TYPES), "integer")
        .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), "number")
        .when(s == "BOOLEAN", "boolean")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .otherwise("other")
    )


def variant_scalar_text(v: Column, kind: Column) -> Column:
    """Exact text of a JSON string, or the text of a JSON number; null for other kinds."""
    return F.when(kind.isin("string", "integer", "number"), v.cast("string"))


def variant_strict_int(v: Column, kind: Column, bits: int) -> Column:
    """Integer value of a JSON integer literal or a strict digit string, within ``bits``.

    Null when the value is of another kind, not an integer, or out of range.
    """
    as_long = F.when(kind == "integer", v.cast("bigint")).when(
        kind == "string", strict_int(v.cast("string"), 64)
    )
    if bits == 32:
        in_range = as_long.between(INT32_MIN, INT32_MAX)
        return F.when(in_range, as_long.cast("int"))
    return as_long
