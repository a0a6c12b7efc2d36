"""Parse CSV with a header line and multiple measures per line. Each file has its own header::

    shop,country,device,visit,customer,action,file_time,search,item,category,amount

Records store name/value pairs: dimensions and text measures in ``texts``, and the numeric measure in
``numbers``. ``text_names`` and ``number_name`` preserve the header, since tables do not retain its order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.pairs import to_pair_list, non_null_pairs, get_pair_value
from tidewell.functions.values import non_empty, parse_double
from tidewell.sources.lines import line_shard, line_time, split_fields
from tidewell.sources.records import Parsed, with_columns_evaluated_once

# Zero-based field positions. Field 6, the file's own timestamp, is unused.
DIMENSION_FIELDS = (0, 1, 2, 3, 4, 5)
TEXT_FIELDS = (7, 8, 9)
NUMBER_FIELD = 10
FIELD_COUNT = 11

MEASURE_NAME = "metrics"


def parse(lines: DataFrame) -> Parsed:
    """Validate numbered lines against their file's header (line 0). Fields after the eleventh are ignored.

    Reject reasons, in order of precedence: ``bad_header``, ``malformed_row`` (too few
    fields), ``bad_value`` (invalid numeric measure) and ``no_measures``.
    """
    fields = [F.get("fields", position) for position in range(FIELD_COUNT)]
    texts = [non_empty(fields[position]) for position in TEXT_FIELDS]
    raw_number = fields[NUMBER_FIELD]
    reason = (
        F.when(F.col("number_name").isNull(), "bad_header")
        .when(raw_number.isNull(), "malformed_row")
        .when((raw_number != "") & parse_double(raw_number).isNull(), "bad_value")
        .when(F.coalesce(*texts, non_empty(raw_number)).isNull(), "no_measures")
    )
    validated_df = with_columns_evaluated_once(
        _join_header(lines), fields=split_fields("line", FIELD_COUNT)
    ).withColumn("reason", reason)
    record_columns = [
        F.lit(MEASURE_NAME).alias("measure_name"),
        line_time().alias("time"),
        "text_names",
        "number_name",
        to_pair_list(
            zip(
                _text_names(),
                [*(fields[position] for position in DIMENSION_FIELDS), *texts],
            )
        ).alias("texts"),
        to_pair_list([(F.col("number_name"), parse_double(raw_number))]).alias(
            "numbers"
        ),
    ]
    return Parsed(
        validated_df,
        ["file_id", "line_no", *record_columns],
        ["file_id", "line_no", "line"],
    )


def _join_header(lines: DataFrame) -> DataFrame:
    """Join each data line to its file's header. The join key includes the shard to avoid skew from large files."""
    sharded_df = lines.withColumn("shard", line_shard())
    header = split_fields(
        F.max(F.when(F.col("line_no") == 0, F.col("line"))), FIELD_COUNT
    )

    def disambiguate_name(name: Column, idx: Column) -> Column:
        """Suffix a duplicate name with a comma and its index. Real names cannot contain commas."""
        return F.when(F.array_position("names", name) == idx + 1, name).otherwise(
            F.concat_ws(",", name, idx)
        )

    headers_df = (
        sharded_df.groupBy("file_id")
        .agg(header.alias("header"), F.collect_set("shard").alias("shards"))
        .withColumn(
            "names",
            F.array(
                *[
                    F.get("header", position)
                    for position in (*DIMENSION_FIELDS, *TEXT_FIELDS)
                ]
            ),
        )
        .select(
            "file_id",
            F.transform("names", disambiguate_name).alias("text_names"),
            F.get("header", NUMBER_FIELD).alias("number_name"),
            F.explode("shards").alias("shard"),
        )
    )
    return (
        sharded_df.filter(F.col("line_no") != 0)
        .join(headers_df, ["file_id", "shard"], "left")
        .drop("shard")
    )


def _text_names() -> list[Column]:
    return [
        F.col("text_names")[idx]
        for idx in range(len(DIMENSION_FIELDS) + len(TEXT_FIELDS))
    ]


def _get_raw_name_value(name: Column) -> tuple[Column, Column]:
    return F.substring_index(name, ",", 1), get_pair_value(F.col("texts"), name)


def dimensions() -> Column:
    """Return a record's six dimensions as name/value pairs in field order, including empty values."""
    return to_pair_list(
        map(_get_raw_name_value, _text_names()[: len(DIMENSION_FIELDS)])
    )


def text_measures() -> Column:
    """Return a record's non-empty text measures as name/value pairs in field order."""
    return non_null_pairs(
        map(_get_raw_name_value, _text_names()[len(DIMENSION_FIELDS) :])
    )


def number_value() -> Column:
    """Return a record's numeric measure, or null if the field was empty."""
    return F.get("numbers", 0)["value"]


def get_text_value(name: str) -> Column:
    """Return the value of the first dimension or text measure called ``name``, or null if missing or empty."""
    return non_empty(get_pair_value(F.col("texts"), name))


def get_dimension_value(name: str) -> Column:
    """Return the value of the first dimension called ``name``, or null if missing or empty."""
    return F.when(
        F.array_position("text_names", name) <= len(DIMENSION_FIELDS),
        get_text_value(name),
    )


def to_single_measure(records_df: DataFrame) -> DataFrame:
    """Unpivot freshly parsed records into one row per non-null measure, each with its record's ``dimensions``."""

    def build_measure(
        field_no: int, name: Column, text: Column | None, number: Column | None
    ) -> Column:
        struct_fields = {
            "field_no": field_no,
            "measure_name": name,
            "measure_varchar": text,
            "measure_double": number,
        }
        return F.struct(
            *[
                F.lit(value).alias(field_name)
                for field_name, value in struct_fields.items()
            ]
        )

    text_pairs = {
        field_no: F.col("texts")[idx]
        for idx, field_no in enumerate(TEXT_FIELDS, len(DIMENSION_FIELDS))
    }
    measures = [
        build_measure(
            field_no, F.substring_index(pair["name"], ",", 1), pair["value"], None
        )
        for field_no, pair in text_pairs.items()
    ]
    measures.append(
        build_measure(NUMBER_FIELD, F.col("number_name"), None, number_value())
    )
    return (
        records_df.withColumn("dimensions", F.slice("texts", 1, len(DIMENSION_FIELDS)))
        .select(
            "file_id", "line_no", "time", "dimensions", F.inline(F.array(*measures))
        )
        .filter(
            F.col("measure_varchar").isNotNull() | F.col("measure_double").isNotNull()
        )
    )
