"""Parse headerless CSV with one measure per line.

Each line has three dimension name/value pairs, followed by the measure name, value and type tag::

    province,p1,region,r1,factory,A,still_water,60.0,DOUBLE
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.pairs import to_pair_list
from tidewell.functions.values import (
    VALUE_COLUMNS,
    reject_reason,
    parse_measure_columns,
)
from tidewell.sources.lines import line_time, split_fields
from tidewell.sources.records import Parsed, with_columns_evaluated_once

FIELD_COUNT = 9


def parse(lines: DataFrame) -> Parsed:
    """Validate numbered lines without a shuffle. Fields after the ninth are ignored.

    A line is rejected as ``malformed_row`` if a field is missing or empty, or a dimension name is duplicated.
    Otherwise it may be rejected as ``unknown_type``, or as ``bad_value`` if the value does not match its type.
    """
    *dimension_fields, measure_name, value, type_tag = (
        F.get("fields", position) for position in range(FIELD_COUNT)
    )
    dim_name_1, dim_name_2, dim_name_3 = dimension_fields[::2]
    is_well_formed = (
        type_tag.isNotNull()
        & ~F.array_contains(F.slice("fields", 1, FIELD_COUNT), "")
        & (dim_name_1 != dim_name_2)
        & (dim_name_1 != dim_name_3)
        & (dim_name_2 != dim_name_3)
    )
    split_df = with_columns_evaluated_once(
        lines, fields=split_fields("line", FIELD_COUNT)
    )
    typed_df = with_columns_evaluated_once(
        split_df, **parse_measure_columns(value, type_tag)
    )
    validated_df = typed_df.withColumn(
        "reason", reject_reason(is_well_formed, type_tag)
    )
    dimensions = to_pair_list(zip(dimension_fields[::2], dimension_fields[1::2]))
    record_columns = [
        dimensions.alias("dimensions"),
        measure_name.alias("measure_name"),
        line_time().alias("time"),
    ]
    return Parsed(
        validated_df,
        ["file_id", "line_no", *record_columns, *VALUE_COLUMNS],
        ["file_id", "line_no", "line"],
    )
