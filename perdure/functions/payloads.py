"""JSON payloads: strict decoding of external input and lossless encoding of results."""

from __future__ import annotations

import secrets
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    inline_outer,
    is_variant_null,
    lit,
    map_values,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    schema_of_variant,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
ISO_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_ISO_DATE_PATTERN = r"^\d{4}-\d\d-\d\d\z"
# Appended to the input to verify that the parser consumed all of it. Random, so that input cannot spoof it.
_SENTINEL = secrets.token_hex(16)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, using a single-element array so that `value` is evaluated only once."""
    return transform(array(value), lambda x: func(x))[0]


def to_data_type(data_type: DataType | str) -> DataType:
    return DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type


def encode(value: Column) -> Column:
    """Serialize a value of any type to JSON, with ISO 8601 timestamps. Nulls are preserved."""
    # `to_json` does not accept scalars, so wrap the value in an array and strip the brackets afterwards.
    json_array = to_json(array(value), ISO_TIMESTAMP_OPTIONS)
    return when(value.isNotNull(), regexp_extract(json_array, r"(?s)^\[(.*)\]\z", 1))


def deserialize_payload(payload: Column, data_type: DataType | str) -> Column:
    """Deserialize a trusted payload that is assumed to match `data_type`. This is the inverse of `encode`."""
    json_array = concat(lit("["), payload, lit("]"))
    return get(
        from_json(json_array, ArrayType(to_data_type(data_type)), {"timeZone": "UTC"}),
        0,
    )


def parse_json_object(text: Column, schema: StructType | str) -> Column:
    """Parse `text` as JSON, returning null unless the entire string is a single object that matches `schema`.

    `from_json` stops after the first value, so the text is also parsed as the first element of an array, followed by a
    sentinel. The parser reaches the sentinel only if the text has no trailing content and does not close the array.
    """
    elements = from_json(
        concat(lit("["), text, lit(f',"{_SENTINEL}"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    wrapper_schema = (
        StructType().add("value", to_data_type(schema)).add("corrupt", StringType())
    )
    parsed = from_json(
        concat(lit('{"value":'), text, lit("}")), wrapper_schema, _STRICT_JSON_OPTIONS
    )
    return when(
        get(elements, 1) == _SENTINEL,
        bind_once(parsed, lambda p: when(p["corrupt"].isNull(), p["value"])),
    )


def cast_variant_strict(value: Column, data_type: DataType) -> Column:
    """Cast a variant to a scalar `data_type` without coercion, returning null if its JSON type does not match."""
    variant_type = schema_of_variant(value)
    if isinstance(data_type, IntegralType):
        return when(variant_type == "BIGINT", value.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return when(
            variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), value.try_cast(data_type)
        )
    if isinstance(data_type, BooleanType):
        return when(variant_type == "BOOLEAN", value.try_cast(data_type))
    text = when(variant_type == "STRING", value.try_cast("string"))
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return regexp_substr(text, lit(_ISO_DATE_PATTERN)).try_cast(data_type)
    if isinstance(data_type, TimestampType):
        iso_timestamp = regexp_substr(text, lit(_ISO_TIMESTAMP_PATTERN))
        return regexp_replace(iso_timestamp, r"(T\d\d:\d\d)(?!:)", "$1:00").try_cast(
            data_type
        )
    raise TypeError(f"payloads cannot hold {data_type.simpleString()}")


def _to_variant_schema(data_type: DataType) -> DataType:
    """Replace every leaf type with a variant so that `from_json` parses values without type coercion."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_variant_schema(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_variant_schema(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(StringType(), _to_variant_schema(data_type.valueType))
    return VariantType()


def _cast_to_schema(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = (
            _cast_to_schema(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(value, lambda x: _cast_to_schema(x, data_type.elementType))
    if isinstance(data_type, MapType):
        return transform_values(
            value, lambda _, v: _cast_to_schema(v, data_type.valueType)
        )
    return cast_variant_strict(value, data_type)


def _first_type_mismatch(value: Column, data_type: DataType, path: str) -> Column:
    """Return an error message for the first leaf of the wrong type, or null. Missing and null leaves are valid."""
    if isinstance(data_type, StructType):
        mismatches = (
            _first_type_mismatch(value[f.name], f.dataType, f"{path}.{f.name}")
            for f in data_type
        )
        return reduce(coalesce, mismatches)
    if isinstance(data_type, MapType):
        return _first_type_mismatch(
            map_values(value), ArrayType(data_type.valueType), path
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        return array_min(
            transform(
                value, lambda x: _first_type_mismatch(x, element_type, f"{path}[]")
            )
        )
    has_value = value.isNotNull() & ~is_variant_null(value)
    return when(
        has_value & cast_variant_strict(value, data_type).isNull(),
        f"{path} is no {data_type.simpleString()}",
    )


def decode(df: DataFrame, column: str, schema: StructType | str) -> DataFrame:
    """Decode a column of JSON objects, recording an error for each row that does not match `schema`.

    Types are not coerced: "3" is not an int and 3 is not a string. Fields may be missing or null, unknown
    fields are ignored, and names are case-sensitive. Adds `decoded`, `decode_error` (the error message) and
    `decode_status` (DECODED, FAILED, or EMPTY for SQL null and JSON null).
    """
    validated_df = with_columns_no_pushdown(
        df, _checked=decode_value(col(column), schema)
    )
    status_sql = "CASE WHEN decode_error IS NOT NULL THEN 'FAILED' WHEN decoded IS NULL THEN 'EMPTY' ELSE 'DECODED' END"
    return validated_df.selectExpr(
        "* EXCEPT (_checked)",
        "_checked.problem AS decode_error",
        "_checked.value AS decoded",
    ).withColumn("decode_status", expr(status_sql))


def decode_value(text: Column, schema: StructType | str) -> Column:
    """Column-level `decode`: return a struct with either `value` or `problem` set. An empty payload has neither."""
    schema = to_data_type(schema)

    def validate_and_cast(raw: Column) -> Column:
        def build_result(error_msg: Column) -> Column:
            return struct(
                when(error_msg.isNull(), _cast_to_schema(raw, schema)).alias("value"),
                error_msg.alias("problem"),
            )

        mismatch = _first_type_mismatch(raw, schema, "$")
        return bind_once(
            when(raw.isNull(), "not a JSON object of the expected shape").otherwise(
                mismatch
            ),
            build_result,
        )

    return when(
        ~text.rlike(r"^[ \t\r\n]*null[ \t\r\n]*\z"),
        bind_once(
            parse_json_object(text, _to_variant_schema(schema)), validate_and_cast
        ),
    )


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown, so that downstream filters do not recompute them.

    The optimizer pushes a filter below a projection by inlining the projected expression at every
    reference. It cannot do that through a generator, so this uses one that yields exactly one row.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline_outer(array(values)))
