"""Parse results that the CSV and write request readers pass to the load step."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.sources import storage


@dataclass(frozen=True)
class Parsed:
    """Validated input. The ``reason`` column is null for valid rows and holds the reject reason otherwise."""

    rows: DataFrame
    record_columns: Sequence[Column | str]
    reject_columns: Sequence[Column | str]

    def staged(self) -> "Parsed":
        """Materialize the parsed input once so records and rejects can be read independently."""
        is_valid = F.col("reason").isNull()
        record = F.when(is_valid, F.struct(*self.record_columns)).alias("record")
        reject = F.when(~is_valid, F.struct(*self.reject_columns)).alias("reject")
        staged_df = storage.materialize(
            self.rows.select(record, reject, "reason"), partition_by="reason"
        )
        return Parsed(staged_df, ["record.*"], ["reject.*"])

    @property
    def records(self) -> DataFrame:
        """The valid rows, with typed columns. Dynamically named fields are stored as arrays of name/value pairs."""
        return self.rows.filter(F.col("reason").isNull()).select(*self.record_columns)

    @property
    def rejects(self) -> DataFrame:
        """The rejected rows in their original form, rebalanced into fewer partitions since each task produces few."""
        return (
            self.rows.filter(F.col("reason").isNotNull())
            .select(*self.reject_columns, "reason")
            .hint("rebalance")
        )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values instead of re-evaluating them."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
        ),
    )
