"""Parse strings that must contain exactly one JSON value."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    is_valid_utf8,
    json_object_keys,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructType

# A random sentinel key, so the input cannot forge the end of the envelope.
_END_SENTINEL = f"end {uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_document(text: Column, schema: DataType, outline: DataType) -> Column:
    """Parse `text` with `schema`; return null unless it is one complete value matching `outline`.

    Plain `from_json` ignores anything after the first value, and coerces an object to a
    single-element array. Wrapping the input in an envelope prevents both. It also cannot
    distinguish syntax errors from field type mismatches, so only records it flags as corrupt are
    revalidated against `outline`, a looser schema that every acceptable document matches.
    """
    envelope = concat(lit('{"values":['), text, lit(f'],"{_END_SENTINEL}":true}}'))

    def parse_as(data_type: DataType, strict: bool = True) -> Column:
        envelope_schema = (
            StructType()
            .add("values", ArrayType(data_type))
            .add(_END_SENTINEL, BooleanType())
        )
        result = from_json(
            envelope, envelope_schema.add("fault", StringType()), _STRICT_JSON_OPTIONS
        )

        def extract_single_value(parsed: Column) -> Column:
            is_complete = parsed[_END_SENTINEL] & (size(parsed["values"]) == 1)
            is_valid = is_complete & parsed["fault"].isNull() if strict else is_complete
            return when(is_valid, parsed["values"][0])

        # Bind the result to a lambda variable to avoid reparsing the JSON on every reference.
        return transform(array(result), extract_single_value)[0]

    lenient_result = when(parse_as(outline).isNotNull(), parse_as(schema, strict=False))
    # Input that closes the envelope's array must open another one, which adds an extra key.
    is_envelope_intact = size(json_object_keys(envelope)) == 2
    return when(
        is_valid_utf8(text) & is_envelope_intact,
        coalesce(parse_as(schema), lenient_result),
    )
