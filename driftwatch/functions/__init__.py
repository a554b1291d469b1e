"""Column-level building blocks: text decoding, strict parsing, JSON fields."""

from driftwatch.functions.text import (
    STRICT_INTEGER_PATTERN,
    has_unstable_number,
    is_utf8,
    json_literals,
    json_objects,
    json_text_objects,
    single_object,
    strict_int,
    utf8_text,
    variant_kind,
    variant_scalar_text,
    variant_strict_int,
)

__all__ = [
    "STRICT_INTEGER_PATTERN",
    "has_unstable_number",
    "is_utf8",
    "json_literals",
    "json_objects",
    "json_text_objects",
    "single_object",
    "strict_int",
    "utf8_text",
    "variant_kind",
    "variant_scalar_text",
    "variant_strict_int",
]
