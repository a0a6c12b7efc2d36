"""Render rows as lines of text, such as ``{id=7, note=NULL, tags=[a, b], [{time=..., value=1.5}]}``.

Scalars, arrays and nulls are prefixed with their column name. Structs and time series are
self-describing and omit the prefix. Strings are written verbatim, without quoting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StructField,
    StructType,
    TimestampType,
)

from tidewell.functions.names import column
from tidewell.functions.times import utc_text


def render_row(schema: StructType) -> Column:
    """Build a column expression that renders a row with this schema as text."""
    return _render_record(
        [_render_field(column(field.name), field) for field in schema]
    )


def is_series(data_type: DataType) -> bool:
    """Check whether the type is a time series: an array of ``(time, value)`` structs."""
    element_type = data_type.elementType if isinstance(data_type, ArrayType) else None
    return (
        isinstance(element_type, StructType)
        and element_type.names == ["time", "value"]
        and isinstance(element_type["time"].dataType, TimestampType)
    )


def _render_record(fields: list[Column]) -> Column:
    return F.concat(F.lit("{"), F.concat_ws(", ", *fields), F.lit("}"))


def _render_field(value: Column, field: StructField) -> Column:
    text = _render_value(value, field.dataType)
    if not (isinstance(field.dataType, StructType) or is_series(field.dataType)):
        text = F.concat(F.lit(f"{field.name}="), text)
    return F.coalesce(text, F.lit(f"{field.name}=NULL"))


def _render_value(value: Column, data_type: DataType) -> Column:
    """Render a value as text, preserving null."""
    if isinstance(data_type, StructType):
        return F.when(
            value.isNotNull(),
            _render_record(
                [_render_field(value[field.name], field) for field in data_type]
            ),
        )
    if isinstance(data_type, ArrayType):
        elements = F.transform(
            value, lambda element: _render_value(element, data_type.elementType)
        )
        return F.concat(F.lit("["), F.array_join(elements, ", ", "NULL"), F.lit("]"))
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _render_value(F.map_entries(value), ArrayType(entry_type))
    if isinstance(data_type, TimestampType):
        return utc_text(value)
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    return value.cast("string")
