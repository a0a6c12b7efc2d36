"""Strict parsing of string values. Whitespace is not trimmed, and invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewell.functions.numbers import finite_or_null

# Maps each type tag to the column that stores values of that type.
MEASURE_COLUMNS = {
    "DOUBLE": "measure_double",
    "BIGINT": "measure_bigint",
    "VARCHAR": "measure_varchar",
    "BOOLEAN": "measure_boolean",
}
VALUE_COLUMNS = tuple(MEASURE_COLUMNS.values())

# Possessive quantifiers prevent backtracking, keeping match time linear on very long fields.
_DECIMAL = r"[+-]?([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?"
_INTEGER = r"[+-]?[0-9]++"
_EPOCH_MILLIS = r"[0-9]{1,13}"
_DATE_AND_TIME = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
)


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def non_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    return F.when(_matches(text, _DECIMAL), finite_or_null(text.try_cast("double")))


def parse_bigint(text: Column) -> Column:
    """Parse a signed 64-bit integer."""
    return F.when(_matches(text, _INTEGER), text.try_cast("bigint"))


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring ASCII case."""
    return F.when(_matches(text, "(?i)true"), True).when(
        _matches(text, "(?i)false"), False
    )


def parse_epoch_millis(text: Column) -> Column:
    """Parse epoch milliseconds (1 to 13 digits) as a timestamp."""
    return F.when(
        _matches(text, _EPOCH_MILLIS), F.timestamp_millis(text.try_cast("bigint"))
    )


def parse_utc_time(text: Column) -> Column:
    """A UTC time like ``2025-02-24 09:53:06.299000``."""
    return F.when(
        _matches(text, _DATE_AND_TIME), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


_PARSERS = {
    "DOUBLE": parse_double,
    "BIGINT": parse_bigint,
    "VARCHAR": non_empty,
    "BOOLEAN": parse_boolean,
}


def parse_measure_columns(text: Column, type_tag: Column) -> dict[str, Column]:
    """Return the four measure columns, with the parsed value in the one matching ``type_tag`` and null in the rest."""
    return {
        name: F.when(type_tag == tag, _PARSERS[tag](text))
        for tag, name in MEASURE_COLUMNS.items()
    }


def infer_type_tag() -> Column:
    """Infer a row's type tag from its four measure columns, or return null if they are all null."""
    return F.coalesce(
        *[F.when(F.col(name).isNotNull(), tag) for tag, name in MEASURE_COLUMNS.items()]
    )


def reject_reason(is_well_formed: Column, type_tag: Column) -> Column:
    """Return a row's rejection reason, or null if it is valid. Requires the ``parse_measure_columns`` columns."""
    return (
        F.when(~is_well_formed.eqNullSafe(True), "malformed_row")
        .when(~type_tag.isin(*MEASURE_COLUMNS).eqNullSafe(True), "unknown_type")
        .when(infer_type_tag().isNull(), "bad_value")
    )
