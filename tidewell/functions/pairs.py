"""Helpers for arrays of ``(name, value)`` structs, which store fields whose names come from the data."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def is_pair_list(data_type: DataType) -> bool:
    """Check whether the type is an array of ``(name, value)`` structs."""
    element_type = data_type.elementType if isinstance(data_type, ArrayType) else None
    return isinstance(element_type, StructType) and element_type.names == [
        "name",
        "value",
    ]


def to_pair_list(pairs: Iterable[tuple[Column, Column]]) -> Column:
    """Build an array of ``(name, value)`` structs."""
    return F.array(
        *[F.struct(name.alias("name"), value.alias("value")) for name, value in pairs]
    )


def non_null_pairs(pairs: Iterable[tuple[Column, Column]]) -> Column:
    """Build an array of ``(name, value)`` structs, dropping pairs with a null value."""
    return F.filter(to_pair_list(pairs), lambda pair: pair["value"].isNotNull())


def get_pair_value(pairs: Column, name: Column | str) -> Column:
    """Return the value of the first pair with this name, or null if there is no match."""
    return F.get(pairs, (F.array_position(pairs["name"], name) - 1).cast("int"))[
        "value"
    ]
