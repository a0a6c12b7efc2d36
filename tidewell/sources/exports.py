"""Export query results as files that round-trip losslessly, with a manifest and metadata::

    <export>/metadata.json             columns, types, format, compression, partition columns
    <export>/manifest-<part>.json      the URL of every completed data file
    <export>/results/[name=value/]...  the data files

A manifest is published after its files are complete, and readers open only files listed in a manifest.
"""

import json
import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tidewell.functions.names import column, quoted
from tidewell.functions.times import TIME_FORMAT
from tidewell.sources import gzip_csv, storage

FORMATS = ("csv", "parquet")

_NESTED_TYPES = (ArrayType, MapType, StructType)
_TIME_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": TIME_FORMAT,
    "timestampNTZFormat": TIME_FORMAT,
}
# RFC 4180 quoting without whitespace trimming. Null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    **_TIME_OPTIONS,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Maps Spark type names to metadata type names. All other types are simply uppercased.
_TYPE_NAMES = {"string": "VARCHAR", "int": "INTEGER"}
_PART_COLUMN = "export_part"
# Matches the trailing name=value partition directories and file name of a URL.
_PARTITIONED_FILE_PATTERN = re.compile(r"(/[^/=]+=[^/]*)*/[^/]*$")
# Readers strip a file's leading byte order mark and treat the Hive default partition as null. Strings
# that could be misread in either way are escaped with a sentinel prefix, a Unicode noncharacter.
_BYTE_ORDER_MARK = "\ufeff"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SENTINEL_CHAR = "\ufffe"


@dataclass(frozen=True)
class Layout:
    """The storage layout of an export. In CSV, nested values are encoded as JSON and binary values as hex."""

    schema: StructType
    file_format: str = "csv"
    compression: str = "gzip"
    partition_by: Sequence[str] = ()

    def __post_init__(self):
        if self.file_format not in FORMATS:
            raise ValueError(
                f"the format must be one of {FORMATS}, not {self.file_format!r}"
            )
        if unknown_columns := set(self.partition_by) - set(self.schema.names):
            raise ValueError(
                f"cannot partition by {sorted(unknown_columns)}: the result has no such columns"
            )
        if not self.file_columns:
            raise ValueError("at least one column must stay inside the files")

    @property
    def file_columns(self) -> list[str]:
        """The columns stored in the data files. Partition columns are stored in directory names."""
        return [name for name in self.schema.names if name not in self.partition_by]

    def to_json(self) -> str:
        def to_column_info(field: StructField) -> dict:
            spark_type = field.dataType.simpleString()
            return {
                "Name": field.name,
                "Type": {"ScalarType": _TYPE_NAMES.get(spark_type, spark_type.upper())},
            }

        metadata = {
            "ColumnInfo": [to_column_info(field) for field in self.schema],
            "format": self.file_format,
            "compression": self.compression,
            "partition_by": list(self.partition_by),
            "schema": self.schema.jsonValue(),
        }
        return json.dumps(metadata, indent=2)

    @classmethod
    def from_metadata(cls, metadata: dict, urls: Sequence[str]) -> "Layout":
        """Build a layout from metadata. Given only ``ColumnInfo``, assume CSV and infer the rest from the URLs."""
        if "schema" in metadata:
            schema = StructType.fromJson(metadata["schema"])
            return cls(
                schema,
                metadata["format"],
                metadata["compression"],
                tuple(metadata["partition_by"]),
            )
        spark_types = {
            type_name: spark_type for spark_type, type_name in _TYPE_NAMES.items()
        }
        types = {
            info["Name"]: info.get("Type", {}).get("ScalarType", "VARCHAR")
            for info in metadata["ColumnInfo"]
        }
        ddl = ", ".join(
            f"{quoted(name)} {spark_types.get(type_name, type_name)}"
            for name, type_name in types.items()
        )
        partition_dirs = (
            _PARTITIONED_FILE_PATTERN.search(urls[0])[0].split("/")[1:-1]
            if urls
            else []
        )
        partition_by = [
            name
            for segment in partition_dirs
            if (name := unquote(segment.partition("=")[0])) in types
        ]
        compression = "gzip" if all(url.endswith(".gz") for url in urls) else "none"
        return cls(StructType.fromDDL(ddl), "csv", compression, partition_by)

    def write(self, df: DataFrame, folder: str, part_id: str | None = None) -> int:
        """Append data files to ``folder`` and return their row count. ``part_id`` adds an innermost partition level."""
        output_columns = [
            self._encoded(field).alias(field.name) for field in self.schema
        ]
        output_columns += [
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in self._padding()
        ]
        output_columns += [F.lit(part_id).alias(_PART_COLUMN)] if part_id else []
        df = df.select(*output_columns)
        if self.partition_by:
            # Rebalance to write few files per partition while still splitting skewed partitions across tasks.
            df = df.hint("rebalance", *map(column, self.partition_by))
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.save(
            folder,
            self.file_format,
            "append",
            [*self.partition_by, *([_PART_COLUMN] if part_id else [])],
            compression=self.compression,
            **self._options(),
        )
        return observation.get["rows"]

    def scan(self, spark: SparkSession, folder: str, paths: Iterable[str]) -> DataFrame:
        """Read data files under ``folder``, restoring the exported schema."""
        # The CSV reader replaces empty fields with its null marker, so the marker must not match any real value.
        # By default, it also treats NUL as an escape character.
        lossless_options = {
            "nullValue": uuid.uuid4().hex,
            "charToEscapeQuoteEscaping": '"',
        }
        # Omit the format so timestamps parse with any fractional-second precision.
        options = {
            name: value
            for name, value in self._options().items()
            if name != "timestampFormat"
        }
        reader = spark.read.options(basePath=folder, **lossless_options, **options)
        storage_schema = StructType(
            [self._stored(field) for field in self.schema] + self._padding()
        )
        df = reader.load(list(paths), self.file_format, storage_schema)
        return df.select(
            *[
                self._decoded(field).alias(field.name, metadata=field.metadata)
                for field in self.schema
            ]
        )

    def _options(self) -> dict[str, str]:
        return _CSV_OPTIONS if self.file_format == "csv" else _TIME_OPTIONS

    def _padding(self) -> list[StructField]:
        """Return a padding field for single-column CSV, where a null would be a blank line that readers skip."""
        needs_padding = self.file_format == "csv" and len(self.file_columns) == 1
        return [StructField("_padding", StringType())] if needs_padding else []

    def _as_text(self, field: StructField) -> bool:
        return self.file_format == "csv" and isinstance(
            field.dataType, (*_NESTED_TYPES, BinaryType)
        )

    def _stored(self, field: StructField) -> StructField:
        return StructField(
            field.name, StringType() if self._as_text(field) else field.dataType
        )

    def _misread_start(self, field: StructField) -> str | None:
        if field.dataType != StringType():
            return None
        if field.name in self.partition_by:
            return _HIVE_DEFAULT_PARTITION
        return (
            _BYTE_ORDER_MARK
            if self.file_format == "csv" and field.name == self.file_columns[0]
            else None
        )

    def _encoded(self, field: StructField) -> Column:
        value = column(field.name)
        if self._as_text(field):
            return (
                F.to_json(value, _TIME_OPTIONS)
                if isinstance(field.dataType, _NESTED_TYPES)
                else F.hex(value)
            )
        if reserved_prefix := self._misread_start(field):
            needs_escaping = value.startswith(reserved_prefix) | value.startswith(
                _SENTINEL_CHAR
            )
            return F.when(
                needs_escaping, F.concat(F.lit(_SENTINEL_CHAR), value)
            ).otherwise(value)
        return value

    def _decoded(self, field: StructField) -> Column:
        raw = column(field.name)
        data_type = field.dataType
        if self._as_text(field):
            return (
                F.from_json(raw, data_type, _TIME_OPTIONS)
                if isinstance(data_type, _NESTED_TYPES)
                else F.unhex(raw)
            )
        if self._misread_start(field):
            return F.when(
                raw.startswith(_SENTINEL_CHAR), F.substr(raw, F.lit(2))
            ).otherwise(raw)
        return raw


@dataclass(frozen=True)
class Export:
    """A completed export, described by its manifests and metadata."""

    spark: SparkSession
    folder: str
    layout: Layout
    urls: list[str]
    row_count: int | None

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Export":
        """Open the export in ``folder``."""
        manifest_paths = _list_manifest_paths(spark, folder)
        if not manifest_paths:
            raise FileNotFoundError(f"there is no finished export in {folder}")
        return cls.described_by(spark, manifest_paths, f"{folder}/metadata.json")

    @classmethod
    def described_by(
        cls, spark: SparkSession, manifest_paths: Sequence[str], metadata_path: str
    ) -> "Export":
        """Load an export from manifest and metadata files. Only ``result_files`` and ``ColumnInfo`` are required."""
        manifests = [
            json.loads(storage.read_text(spark, path)) for path in manifest_paths
        ]
        metadata = json.loads(storage.read_text(spark, metadata_path))
        urls = [
            entry["url"] for manifest in manifests for entry in manifest["result_files"]
        ]
        folder = metadata_path.rpartition("/")[0]
        layout = Layout.from_metadata(metadata, urls)
        if all("row_count" in manifest for manifest in manifests):
            return cls(
                spark,
                folder,
                layout,
                urls,
                sum(manifest["row_count"] for manifest in manifests),
            )
        # External writers list raw file paths without URL encoding.
        return cls(
            spark, folder, layout, [quote(url, safe=":/=") for url in urls], None
        )

    @classmethod
    def latest(cls, spark: SparkSession, prefix: str) -> "Export":
        """Open the latest completed ``export`` run under ``prefix``."""
        for run in reversed(_list_runs(spark, prefix)):
            if _list_manifest_paths(spark, f"{prefix}/{run}"):
                return cls.open(spark, f"{prefix}/{run}")
        raise FileNotFoundError(f"there is no finished export under {prefix}")

    @property
    def description_paths(self) -> tuple[list[str], str]:
        """The manifest paths and metadata path of an export written by this library."""
        return (
            _list_manifest_paths(self.spark, self.folder),
            f"{self.folder}/metadata.json",
        )

    def unreadable_files(self) -> dict[str, str]:
        """Map unreadable URLs to 'missing_file' or 'broken_file' (gzipped CSV that executors fail to decompress)."""
        url_by_path = {
            storage.qualify_path(self.spark, unquote(url)): url for url in self.urls
        }
        problems = {
            url: "missing_file"
            for path, url in url_by_path.items()
            if not storage.exists(self.spark, path)
        }
        existing_paths = [
            storage.literal_path(url)
            for url in url_by_path.values()
            if url not in problems
        ]
        if existing_paths and (self.layout.file_format, self.layout.compression) == (
            "csv",
            "gzip",
        ):
            df = self.spark.read.format("binaryFile").load(existing_paths)
            valid_paths = {
                path
                for (path,) in df.filter(gzip_csv.is_valid_gzip("content"))
                .select("path")
                .collect()
            }
            problems = {
                url: "broken_file"
                for path, url in url_by_path.items()
                if path not in valid_paths
            } | problems
        return problems

    def read(self) -> DataFrame:
        """Return the exported rows. Empty strings in partition columns are read back as null."""
        return self._rows

    def preview(self, limit: int = 10, offset: int = 0) -> DataFrame:
        """Return up to ``limit`` exported rows, starting at ``offset``."""
        return self.read().offset(offset).limit(limit)

    @cached_property
    def _rows(self) -> DataFrame:
        """The export's DataFrame, memoized because Spark looks up every file when it creates a scan."""
        if not self.urls:
            return storage.create_empty_df(self.spark, self.layout.schema)
        base_path = unquote(_PARTITIONED_FILE_PATTERN.sub("", self.urls[0], count=1))
        return self.layout.scan(
            self.spark, base_path, map(storage.literal_path, self.urls)
        )


def export(
    df: DataFrame,
    prefix: str,
    file_format: str = "csv",
    compression: str = "gzip",
    partition_by: Sequence[str] = (),
) -> Export:
    """Export ``df`` as the next numbered run under ``prefix``, superseding earlier runs.

    Nothing is overwritten. An interrupted run has no manifest and is never read.
    """
    spark = df.sparkSession
    layout = Layout(
        df.schema.toNullable(),
        file_format.lower(),
        compression.lower(),
        tuple(partition_by),
    )
    run_number = (
        max((int(run.split("-")[1]) for run in _list_runs(spark, prefix)), default=0)
        + 1
    )
    folder = storage.new_run_folder(
        storage.qualify_path(spark, prefix), f"run-{run_number:06}"
    )
    _publish_export(df, folder, layout, 0, None)
    return Export.open(spark, folder)


def export_part(
    df: DataFrame, folder: str, part_number: int, partition_by: Sequence[str] = ()
) -> None:
    """Append a part to the incremental gzipped CSV export in ``folder``, unless it is already published."""
    if not storage.exists(df.sparkSession, _manifest_path(folder, part_number)):
        layout = Layout(df.schema.toNullable(), partition_by=tuple(partition_by))
        _publish_export(
            df, folder, layout, part_number, f"{part_number}-{uuid.uuid4().hex[:16]}"
        )


def _publish_export(
    df: DataFrame, folder: str, layout: Layout, part_number: int, part_id: str | None
) -> None:
    spark = df.sparkSession
    results_dir = f"{folder}/results"
    row_count = layout.write(df, results_dir, part_id)
    path_glob = (
        "/".join(
            [
                results_dir,
                *["*"] * len(layout.partition_by),
                f"{_PART_COLUMN}={part_id}",
            ]
        )
        if part_id
        else results_dir
    )
    urls = (
        sorted(layout.scan(spark, results_dir, [path_glob]).inputFiles())
        if row_count
        else []
    )
    if not storage.exists(spark, f"{folder}/metadata.json"):
        storage.publish_text(spark, f"{folder}/metadata.json", layout.to_json())
    manifest = {"result_files": [{"url": url} for url in urls], "row_count": row_count}
    storage.publish_text(
        spark, _manifest_path(folder, part_number), json.dumps(manifest, indent=2)
    )


def _manifest_path(folder: str, part_number: int) -> str:
    return f"{folder}/manifest-{part_number:08}.json"


def _list_manifest_paths(spark: SparkSession, folder: str) -> list[str]:
    return [
        f"{folder}/{name}"
        for name in storage.list_names(spark, folder)
        if name.startswith("manifest-")
    ]


def _list_runs(spark: SparkSession, prefix: str) -> list[str]:
    return [
        name
        for name in storage.list_names(spark, prefix)
        if re.fullmatch(r"run-\d+-[0-9a-f]+", name)
    ]
