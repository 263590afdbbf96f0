"""Parsing of JSON that may be truncated, have trailing garbage or not match its schema."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from viewledger.schemas import TEXT, struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

# Randomized per process so that input data cannot spoof the wrapper it is parsed in.
FRAME_MARKER = f"frame_{uuid4().hex}"

# Number literals that Spark would normalize: those with a fraction or exponent, and negative zero.
_NORMALIZED_NUMBER_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?|[eE][+-]?[0-9]++)|-0"
)


def parse_document(text: Column, schema: DataType) -> Column:
    """Parse `text` with `schema`; return null unless it is exactly one JSON value of that type.

    This works around two limitations of `from_json`. First, it ignores anything after the first
    value, so the text is wrapped in an array whose second element must parse as a marker. Second,
    it drops an entire array of objects if any element is not an object. These rare documents are
    re-read with string elements, which are then parsed individually.

    Such an array must be `schema` itself or one of its fields, and the first leaf of `schema` must
    be a string.
    """
    marker, marker_path = _marker_document(schema)
    wrapped_json = F.concat(
        F.lit(f'{{"{FRAME_MARKER}":['), text, F.lit(f",{json.dumps(marker)}]}}")
    )

    def parse_wrapper(document_schema: DataType) -> Column:
        wrapper_schema = struct(
            **{FRAME_MARKER: ArrayType(document_schema)}, malformed=TEXT
        )
        return F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)

    def get_valid_documents(wrapper: Column) -> Column:
        return F.when(wrapper["malformed"].isNull(), wrapper[FRAME_MARKER])

    def get_single_document(documents: Column) -> Column:
        marker_value = F.get(documents, 1)
        for key in marker_path:
            marker_value = F.get(marker_value, 0) if key is None else marker_value[key]
        return F.when(
            (F.array_size(documents) == 2) & (marker_value == FRAME_MARKER),
            F.get(documents, 0),
        )

    opening_bracket = "[" if isinstance(schema, ArrayType) else "{"
    raw_documents = F.when(
        starts_with_bracket(text, opening_bracket),
        _let(parse_wrapper(TEXT), get_valid_documents),
    )
    fallback = F.transform(
        raw_documents, lambda document: _parse_leniently(document, schema)
    )
    return _let(
        F.coalesce(_let(parse_wrapper(schema), get_valid_documents), fallback),
        get_single_document,
    )


def preserve_number_literals(text: Column, keys: Iterable[str]) -> Column:
    """Quote the JSON numbers under `keys` that Spark would normalize when read as strings."""
    pattern = rf'("(?:{"|".join(keys)})"\s*+:\s*+)({_NORMALIZED_NUMBER_PATTERN})'
    return F.regexp_replace(text, pattern, '$1"$2"')


def disambiguate_objects(text: Column, keys: Iterable[str]) -> Column:
    """Rewrite JSON so that, under `keys`, only objects start with `{` when read as strings.

    String values that start with a brace are prefixed with a space.
    """
    pattern = rf'("(?:{"|".join(keys)})"\s*+:\s*+")'
    may_be_ambiguous = text.contains('"{') | text.contains(r'"\u007')
    return F.when(may_be_ambiguous, F.regexp_replace(text, pattern, "$1 ")).otherwise(
        text
    )


def parse_variant_object(text: Column, fallback_schema: StructType) -> Column:
    """Parse a JSON object into a variant; return null for any other value.

    Variants do not allow duplicate keys. An object with duplicates is reduced to the last value of
    each field in `fallback_schema`.
    """
    deduplicated = F.parse_json(
        F.to_json(F.from_json(text, fallback_schema, _STRICT_JSON_OPTIONS))
    )
    return F.when(
        text.startswith("{"), F.coalesce(F.try_parse_json(text), deduplicated)
    )


def normalize_json(text: Column) -> Column:
    """Sort keys and remove redundant escapes. JSON with duplicate keys is returned unchanged."""
    return F.coalesce(F.to_json(F.try_parse_json(text)), text)


def starts_with_bracket(text: Column, bracket: str) -> Column:
    """Check whether `text` starts with `bracket`, ignoring leading JSON whitespace."""
    return F.ltrim(text, F.lit(" \t\r\n")).startswith(bracket)


def get_field_text(variant: Column, key: str) -> Column:
    """Return field `key` as a string; null if missing, JSON null or `variant` is not an object."""
    return F.try_variant_get(variant, f"$.{key}", "string")


def nested_literal(value: list | dict, schema: DataType | str) -> Column:
    """Build a literal of any nested type, avoiding the per-element JVM calls that `lit` makes."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _marker_document(schema: DataType) -> tuple[object, list[str | None]]:
    """Return a document with the marker as its first leaf, and the path to it (None = index 0)."""
    if isinstance(schema, ArrayType):
        inner, path = _marker_document(schema.elementType)
        return [inner], [None, *path]
    if isinstance(schema, StructType):
        inner, path = _marker_document(schema[0].dataType)
        return {schema[0].name: inner}, [schema[0].name, *path]
    return FRAME_MARKER, []


def _with_text_elements(schema: DataType) -> DataType:
    if isinstance(schema, StructType):
        return struct(
            **{field.name: _with_text_elements(field.dataType) for field in schema}
        )
    return ArrayType(TEXT) if isinstance(schema, ArrayType) else schema


def _parse_leniently(text: Column, schema: DataType) -> Column:
    """Parse valid, Spark-serialized JSON, nulling only the values that do not match `schema`."""
    lenient_schema = _with_text_elements(schema)
    parsed = F.from_json(text, lenient_schema, _STRICT_JSON_OPTIONS)
    # A string containing an object reads the same as a real object; a leading space separates them.
    probe = F.from_json(
        F.replace(text, F.lit('"{'), F.lit('" {')), lenient_schema, _STRICT_JSON_OPTIONS
    )
    return _let(parsed, lambda value: _parse_elements(value, probe, schema))


def _parse_elements(value: Column, probe: Column, schema: DataType) -> Column:
    """Parse array elements that were read as strings, nulling any that are not objects in `probe`."""
    if isinstance(schema, StructType):
        for field in schema:
            if isinstance(field.dataType, ArrayType):
                parsed = _parse_elements(
                    value[field.name], probe[field.name], field.dataType
                )
                value = value.withField(field.name, parsed)
        return value

    def parse_element(element: Column, probe_element: Column) -> Column:
        parsed = F.from_json(element, schema.elementType, _STRICT_JSON_OPTIONS)
        return F.when(probe_element.startswith("{"), parsed)

    return F.zip_with(value, probe, parse_element)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return F.get(F.transform(F.array(value), func), 0)
