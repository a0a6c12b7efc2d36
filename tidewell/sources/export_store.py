"""Query a collection of stored exports, backed by two tables.

``runs`` has one row per export with its JSON ``manifest`` and ``metadata``; ``objects`` has the
``body`` of each ``url``. Exports differ in columns, column order and partitioning, so each
file is parsed using its own export's metadata. Corrupt data is reported and never fails a job.

Each object is decoded once in the task that scans it, however often it is listed, so bodies are never shuffled.
Entries are materialized before joining: manifests compress so well that Spark would underestimate the broadcast size.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.values import non_empty, parse_double, parse_utc_time
from tidewell.operators.keyed import top_per_key
from tidewell.sources import gzip_csv, storage
from tidewell.sources.dataset import read_table
from tidewell.sources.records import with_columns_evaluated_once

# Maps each record column to its name in the export metadata and the parser for its string value.
RECORD_COLUMNS = {
    "province": ("province", non_empty),
    "region": ("region", non_empty),
    "factory": ("factory", non_empty),
    "measure_name": ("measure_name", non_empty),
    "time": ("time", parse_utc_time),
    "measure_double": ("measure_value::double", parse_double),
    "measure_varchar": ("measure_value::varchar", non_empty),
}


def _extract_json_array_field(
    json_col: str, array_name: str, field_name: str
) -> Column:
    """Extract one field from each element of a JSON array, or return null if the array cannot be parsed."""
    # Wrap the document in brackets so trailing text is a parse error instead of being silently ignored.
    wrapped_json = F.concat(F.lit("["), json_col, F.lit("]"))
    parsed = F.from_json(
        json_col, f"{array_name} array<string>", {"allowSingleQuotes": "false"}
    )
    entries = F.when(F.json_array_length(wrapped_json) == 1, parsed[array_name])
    return F.transform(
        entries, lambda entry: F.get_json_object(entry, f"$.{field_name}")
    )


def _percent_decode(text: Column) -> Column:
    """Decode a URL path segment, treating plus signs and stray percent signs as literals."""
    escaped = F.replace(
        F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"), F.lit("+"), F.lit("%2B")
    )
    return F.try_url_decode(escaped)


def _parse_partition_values(url_col: str) -> Column:
    """Parse a URL's ``name=value`` partition directories into an array of decoded pairs."""
    return F.transform(
        F.regexp_extract_all(url_col, F.lit("(?<![^/])([^/=]++=[^/]*+)/")),
        lambda segment: F.transform(F.split(segment, "=", 2), _percent_decode),
    )


@dataclass(frozen=True)
class ExportStore:
    """The exports listed in ``runs``, whose data files are in ``objects``."""

    runs: DataFrame
    objects: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "ExportStore":
        """Open the store from the raw tables in ``data_dir``."""
        return cls(
            read_table(spark, data_dir, "export_runs"),
            read_table(spark, data_dir, "export_objects"),
        )

    def entries(self, with_empty_exports: bool = False) -> DataFrame:
        """Return one row per manifest entry, with its ``file_no``, ``url`` and non-partition ``file_columns``."""
        column_names = _extract_json_array_field("metadata", "ColumnInfo", "Name")
        file_columns = F.filter(
            column_names,
            lambda name: ~F.array_contains("partition_by", name).eqNullSafe(True),
        )
        explode = F.posexplode_outer if with_empty_exports else F.posexplode
        return (
            with_columns_evaluated_once(
                self.runs,
                urls=_extract_json_array_field("manifest", "result_files", "url"),
            )
            .withColumn("file_columns", file_columns)
            .withColumn("file_count", F.array_size("urls"))
            .select("*", explode("urls").alias("file_no", "url"))
            .drop("manifest", "metadata", "urls")
        )

    def records(self) -> DataFrame:
        """Return the records of all readable files, each with its export, ``file_no`` and ``row_no``."""

        def resolve_column_source(source_name: str) -> Column:
            partition_value = F.try_element_at(
                F.filter("folders", lambda pair: pair[0] == source_name), F.lit(-1)
            )[1]
            return F.struct(
                (F.array_position("file_columns", source_name) - 1)
                .cast("int")
                .alias("field_no"),
                F.when(
                    F.array_contains("partition_by", source_name), partition_value
                ).alias("folder_value"),
            )

        def get_raw_value(name: str) -> Column:
            return F.coalesce(
                F.get("fields", F.col(f"{name}.field_no")), f"{name}.folder_value"
            )

        files_df = (
            self.entries()
            .filter(F.col("file_columns").isNotNull())
            .withColumn("folders", _parse_partition_values("url"))
            .withColumns(
                {
                    name: resolve_column_source(source_name)
                    for name, (source_name, _) in RECORD_COLUMNS.items()
                }
            )
            .select("export_id", "exported_at", "file_no", "url", *RECORD_COLUMNS)
        )
        parsed_columns = [
            parser(get_raw_value(name)).alias(name)
            for name, (_, parser) in RECORD_COLUMNS.items()
        ]
        records_df = self._contents.filter(F.col("row_no").isNotNull()).join(
            storage.materialize(files_df), "url"
        )
        return records_df.select(
            "export_id", "exported_at", "file_no", "row_no", *parsed_columns
        )

    def row_counts(self) -> DataFrame:
        """Return ``file_count``, ``unreadable_files`` and ``row_count`` per export; null for unreadable manifests."""
        record_counts_df = self.objects.select(
            "url", gzip_csv.record_count("body").alias("records")
        )
        file_count = F.col("file_count").cast("long")
        return (
            self.entries(with_empty_exports=True)
            .join(record_counts_df, "url", "left")
            .groupBy("export_id", "file_count")
            .agg(
                F.count("records").alias("readable"),
                F.sum(F.zeroifnull("records")).alias("records"),
            )
            .select(
                "export_id",
                file_count.alias("file_count"),
                (file_count - F.col("readable")).alias("unreadable_files"),
                F.when(file_count.isNotNull(), F.col("records")).alias("row_count"),
            )
        )

    def preview(self, limit: int = 10, offset: int = 0) -> DataFrame:
        """Return the raw ``fields`` of up to ``limit`` records per export, starting at ``record_no`` ``offset``."""
        files_df = storage.materialize(
            self.entries().select("export_id", "file_no", "url")
        )
        head_df = gzip_csv.explode_records(self.objects, offset + limit).filter(
            F.col("row_no").isNotNull()
        )
        records_df = head_df.join(files_df, "url")
        return (
            top_per_key(
                records_df,
                ["export_id"],
                ["file_no", "row_no"],
                offset + limit,
                "place",
            )
            .filter(F.col("place") > offset)
            .select("export_id", (F.col("place") - 1).alias("record_no"), "fields")
        )

    def audit(self) -> DataFrame:
        """Return the ``status`` of each listed or stored URL: 'missing', 'unlisted', 'broken' or 'ok'."""
        listed_df = (
            self.entries()
            .filter(F.col("url").isNotNull())
            .groupBy("url")
            .agg(F.count("*").alias("times_listed"))
        )
        status = (
            F.when(F.col("size_bytes").isNull(), "missing")
            .when(F.col("times_listed").isNull(), "unlisted")
            .when(~F.col("complete"), "broken")
            .otherwise("ok")
        )
        return listed_df.join(self._checked_objects(), "url", "full").select(
            "url",
            F.zeroifnull("times_listed").alias("times_listed"),
            "size_bytes",
            status.alias("status"),
        )

    def problems(self) -> DataFrame:
        """Report what ``records`` skips: exports without a readable manifest, and unreadable entries."""
        problem = (
            F.when(F.col("file_count").isNull(), "bad_manifest")
            .when(F.col("file_columns").isNull(), "bad_metadata")
            .when(
                F.col("file_no").isNotNull() & F.col("complete").isNull(),
                "missing_file",
            )
            .when(~F.col("complete"), "broken_file")
        )
        return (
            self.entries(with_empty_exports=True)
            .join(self._contents.filter(F.col("row_no").isNull()), "url", "left")
            .select("export_id", "file_no", "url", problem.alias("problem"))
            .filter(F.col("problem").isNotNull())
        )

    @cached_property
    def _contents(self) -> DataFrame:
        """Each object's status and records, materialized once for both ``records`` and ``problems``."""
        return storage.materialize(gzip_csv.explode_records(self.objects))

    def _checked_objects(self) -> DataFrame:
        size = F.length("body").cast("long")
        return self.objects.select(
            "url",
            size.alias("size_bytes"),
            gzip_csv.is_valid_gzip("body").alias("complete"),
        )
