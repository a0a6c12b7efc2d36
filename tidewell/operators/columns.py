"""Pivot name-value pairs, such as dimensions, into table columns and unpivot them again.

Every name maps to a column, consistently across writers. Unreserved snake_case names are used as is. Any other
name is sanitized and suffixed with two underscores and a hash, so ``Factory`` never collides with ``factory``.
The original name is stored in the column metadata.
"""

import hashlib
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewell.functions.pairs import is_pair_list, non_null_pairs, get_pair_value
from tidewell.functions.values import VALUE_COLUMNS
from tidewell.sources.table import FOLDER_NO_COLUMN, PERIOD_COLUMN

# Dimensions that are already top-level columns in readings and corrections.
FIXED_DIMENSIONS = ("factory", "province", "region")

# Pivoted columns cannot use these names, because jobs that write to the table may add them.
RESERVED_COLUMNS = {
    *(
        PERIOD_COLUMN,
        FOLDER_NO_COLUMN,
        "measure_name",
        "time",
        "version",
        *VALUE_COLUMNS,
    ),
    *(
        "file_id",
        "line_no",
        "field_no",
        "text_names",
        "number_name",
        "request_id",
        "record_index",
    ),
    *(
        "correction_id",
        "sent_at",
        "reading_id",
        "arrived_at",
        "export_id",
        "export_count",
        "restored",
    ),
    *("outcome", "held", "reason", "existing_version"),
}

_SNAKE_CASE_PATTERN = re.compile(r"[a-z][a-z0-9]*(_[a-z0-9]+)*")
_TEXT, _NUMBER = "string", "double"


def to_column_name(name: str) -> str:
    """Return a deterministic column name that depends only on ``name``."""
    if _SNAKE_CASE_PATTERN.fullmatch(name) and name not in RESERVED_COLUMNS:
        return name
    sanitized = re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_") or "unnamed"
    return f"{sanitized}__{hashlib.sha256(name.encode()).hexdigest()[:12]}"


def pivot_pairs(df: DataFrame, table_schema: StructType) -> DataFrame:
    """Pivot each array of uniquely named pairs into one column per name, reusing columns from ``table_schema``.

    If a column name is already in use, for example with a different data type, the type is appended as a suffix.
    """
    value_types = {
        field.name: field.dataType.elementType["value"].dataType.simpleString()
        for field in df.schema
        if is_pair_list(field.dataType)
    }
    other_cols = [column for column in df.columns if column not in value_types]
    mapping = {(name, _TEXT): name for name in FIXED_DIMENSIONS} | _get_column_mapping(
        table_schema
    )
    used_names = {
        column.lower()
        for column in (*other_cols, *table_schema.names, *FIXED_DIMENSIONS)
    }
    pivoted_cols = []
    for pair_col, name in _collect_pair_names(df, list(value_types)):
        column = to_column_name(name)
        column = mapping.setdefault(
            (name, value_types[pair_col]),
            f"{column}__{value_types[pair_col]}" if column in used_names else column,
        )
        used_names.add(column)
        pivoted_cols.append(
            get_pair_value(F.col(pair_col), name).alias(column, metadata={"name": name})
        )
    return df.select(*other_cols, *pivoted_cols)


def unpivot_pairs(
    df: DataFrame, text_col: str = "dimensions", number_col: str = "numbers"
) -> DataFrame:
    """Reverse ``pivot_pairs``. Both output arrays are sorted by name and omit pairs with null values."""
    mapping = _get_column_mapping(df.schema)

    def build_pairs(value_type: str) -> Column:
        pairs = [
            (F.lit(name), F.col(column))
            for (name, dtype), column in sorted(mapping.items())
            if dtype == value_type
        ]
        return (
            non_null_pairs(pairs)
            if pairs
            else F.array().cast(f"array<struct<name:string,value:{value_type}>>")
        )

    return df.withColumns(
        {text_col: build_pairs(_TEXT), number_col: build_pairs(_NUMBER)}
    ).drop(*(set(mapping.values()) - {text_col, number_col}))


def dimension_columns(schema: StructType) -> list[str]:
    """Return the column names of all dimensions (string-valued pairs)."""
    return [
        column
        for (_, dtype), column in _get_column_mapping(schema).items()
        if dtype == _TEXT
    ]


def dimension_value(schema: StructType, name: str) -> Column:
    """Return the string column for dimension ``name``, or null if the schema has no such dimension."""
    column = _get_column_mapping(schema).get((name, _TEXT))
    return F.col(column) if column else F.lit(None).cast(_TEXT)


def _get_column_mapping(schema: StructType) -> dict[tuple[str, str], str]:
    fields = (
        field
        for field in schema
        if "name" in field.metadata or field.name in FIXED_DIMENSIONS
    )
    return {
        (
            field.metadata.get("name", field.name),
            field.dataType.simpleString(),
        ): field.name
        for field in fields
    }


def _collect_pair_names(df: DataFrame, pair_cols: list[str]) -> list[tuple[str, str]]:
    name_arrays_df = df.select(
        F.posexplode(F.array(*[f"{pair_col}.name" for pair_col in pair_cols]))
    )
    distinct_names = name_arrays_df.select("pos", F.explode("col")).distinct().collect()
    return [(pair_cols[index], name) for index, name in sorted(distinct_names)]
