"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue holding several passes over its documents, reshuffled for each pass. A document copy's virtual
finish time is the queue's cumulative word count through that copy, divided by the source's weight. The mix is all
copies sorted by finish time and truncated at the budget. Any prefix of the mix therefore follows the weights too, and
an exhausted queue's share is redistributed to the others. Only built-in DataFrame functions are used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.llm.documents import doc_id, row_hash
from tidewell.llm.skew import find_hot_keys, salted_join, with_running_total
from tidewell.sources.storage import materialize, temporary_stages

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LEAST_RANGES = 256


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for ``docs``. ``schedule`` has one row per sampled copy, with its ``position`` in words."""

    docs: DataFrame
    sized: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return doc_id, size, source_size, target (of its source), taken (words), copies and source per input row."""
        copy_counts = self.schedule.groupBy("row_no").agg(F.count("*").alias("copies"))
        rows = self.sized.join(copy_counts, "row_no", "left").fillna(0, ["copies"])
        sampled_words = (F.col("size") * F.col("copies")).alias("taken")
        return rows.select(
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "identity.source",
        )

    def stream(self) -> DataFrame:
        """Return each sampled copy's word offset in the mix as ``position`` and its full row as ``document``."""
        unique_docs = self.docs.select(
            _row_fingerprint(self.docs), F.struct("*").alias("document")
        ).dropDuplicates(["identity"])
        sampled = self.schedule.join(self.sized.select("row_no", "identity"), "row_no")
        return sampled.join(unique_docs, "identity").select("position", "document")

    def documents(self) -> DataFrame:
        """Return each input row as many times as it is sampled."""
        return self.stream().select("document.*")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget_ratio: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_ratio`` times the corpus word count, using each document at most ``max_passes`` times.

    ``weights`` is either a mapping from source to weight, with missing sources defaulting to 0, or a list assigned
    round-robin to the sources in name order. Null is treated as a regular source and sorts last. A source's target is
    its weighted share of the budget, capped at ``max_passes`` times its size; any excess goes to the other sources.

    Documents are never split, so a source can miss its target by about one document; the mix never exceeds the
    budget. Documents with no words are never sampled. Every row counts as a document, even with a null or duplicate id.
    Ties are broken by the shuffle order, which depends only on the row and ``seed``, so results are deterministic.
    """
    if max_passes < 1 or budget_ratio < 0 or not weights:
        raise ValueError(
            "a mix needs weights, at least one pass, and a budget that is not negative"
        )
    spark = docs.sparkSession
    n_ranges = max(LEAST_RANGES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    word_count = F.coalesce(
        F.regexp_count(F.col("text").cast("string"), F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    queue_key = F.struct(F.col("source").cast("string").alias("source")).alias("queue")
    with temporary_stages(spark) as persist:
        rows = docs.select(
            _row_fingerprint(docs),
            queue_key,
            word_count.alias("size"),
            F.monotonically_increasing_id().alias("row_no"),
        )
        rows = materialize(rows)
        sources = rows.groupBy("queue").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("count")
        )
        sources = materialize(
            _with_targets(
                sources.withColumn("weight", _weight(weights)), budget_ratio, max_passes
            )
        )
        doc_stats = persist(
            salted_join(
                rows,
                sources.drop("count"),
                "queue",
                find_hot_keys(sources, "queue"),
                "row_no",
            )
        )

        finish_times = materialize(_finish_times(doc_stats, max_passes, seed, n_ranges))
        # The set of active queues only shrinks, so a log-time range of width 1 / n_ranges holds at most roughly that
        # fraction of all words. This range-partitions the sort without sampling, which keeps it deterministic.
        time_range = F.floor(F.log("finish") * n_ranges)
        ordered = with_running_total(
            finish_times,
            "end",
            F.col("size"),
            [],
            time_range,
            ["finish", "draw", "row_no"],
        )
        sampled = ordered.filter(F.col("end") <= F.col("budget"))
        return MixPlan(
            docs,
            doc_stats,
            persist(
                sampled.select(
                    "row_no", (F.col("end") - F.col("size")).alias("position")
                )
            ),
        )


def _row_fingerprint(docs: DataFrame) -> Column:
    """Return a fingerprint that distinguishes rows differing in any column, including passthrough columns."""
    metadata_cols = [
        F.col(f"`{name.replace('`', '``')}`")
        for name in docs.columns
        if name.lower() != "text"
    ]
    metadata_hash = F.xxhash64(F.struct(*metadata_cols).cast("string")).alias("rest")
    return F.struct(
        doc_id(),
        F.col("source").cast("string").alias("source"),
        row_hash(),
        metadata_hash,
    ).alias("identity")


def _weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    source = F.col("queue.source")
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if min(values) < 0:
        raise ValueError("weights cannot be negative")
    if isinstance(weights, Mapping):
        cases = (
            F.when(source.eqNullSafe(F.lit(name)), float(weight))
            for name, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return F.lit([float(weight) for weight in values])[source_index % len(values)]


def _with_targets(
    sources: DataFrame, budget_ratio: float, max_passes: int
) -> DataFrame:
    """Add the ``budget`` and each source's ``target``. The unpartitioned windows process only one row per source.

    Uses water-filling: sources are exhausted in order of size per unit weight. For each source, assuming all earlier
    ones are exhausted gives a candidate level in words per unit weight. The highest candidate is the actual level.
    """
    global_window = Window.partitionBy()
    capacity = F.when(F.col("weight") > 0, F.col("source_size") * max_passes).otherwise(
        0
    )
    running_window = Window.orderBy(F.try_divide(capacity, F.col("weight")), "queue")
    exhausted_capacity = F.sum(capacity).over(running_window) - capacity
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(running_window)
        + F.col("weight")
    )
    return (
        sources.withColumn(
            "budget", F.sum("source_size").over(global_window) * float(budget_ratio)
        )
        .withColumn(
            "level",
            F.try_divide(F.col("budget") - exhausted_capacity, remaining_weight),
        )
        .withColumn(
            "target",
            F.least(
                capacity.cast("double"),
                F.max("level").over(global_window) * F.col("weight"),
            ),
        )
        .drop("level")
    )


def _finish_times(
    doc_stats: DataFrame, max_passes: int, seed: int, n_ranges: int
) -> DataFrame:
    """Return one row per document and pass, with its virtual ``finish`` time."""
    copies = doc_stats.filter((F.col("size") > 0) & (F.col("weight") > 0))
    copies = copies.withColumn(
        "pass_no", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1)))
    )
    copies = copies.withColumn(
        "draw", F.xxhash64("identity", "pass_no", F.lit(seed))
    ).drop("identity")
    range_id = F.floor((F.col("pass_no") * 2 + F.col("draw") / 2.0**64) * n_ranges)
    queued = with_running_total(
        copies, "served", F.col("size"), ["queue"], range_id, ["draw", "row_no"]
    )
    return queued.select(
        "row_no",
        "size",
        "draw",
        "budget",
        (F.col("served") / F.col("weight")).alias("finish"),
    )
