"""Latest state, change detection and version history for registry snapshots.

Keys are first deduplicated by aggregation, leaving at most one entry per key and snapshot. There
is at most one snapshot a day, so per-key windows are small and the dates can be broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.functions.periods import quarter_end
from claimbook.operators.registry import INSURER_COLUMNS, clean_entries

ENTRY_VALUES = ("cnpj", "razao_social", "uf")
_CHANGE_LABELS = {"cnpj": "cnpj", "razao_social": "name", "uf": "uf"}


def clean_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Drop snapshot rows with a null key and clean the insurer names."""
    return clean_entries(snapshots.filter(F.col("registro_operadora").isNotNull()))


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return one entry per key and snapshot date."""
    grouped = clean_snapshot_rows(snapshots).groupBy("registro_ans", "snapshot_date")
    return grouped.agg(_latest_row_agg().alias("row")).select(
        "registro_ans", *(f"row.{name}" for name in ENTRY_VALUES), "snapshot_date"
    )


def get_latest_entries(
    rows: DataFrame, *passthrough_cols: str, **extra_aggs: Column
) -> DataFrame:
    """Return each key's row from its latest snapshot. This operation is idempotent.

    ``passthrough_cols`` come from that row; ``extra_aggs`` are computed over all of the key's rows.
    """
    aggregates = (aggregate.alias(name) for name, aggregate in extra_aggs.items())
    latest = rows.groupBy("registro_ans").agg(
        _latest_row_agg(*passthrough_cols).alias("row"), *aggregates
    )
    value_cols = (
        f"row.{name}" for name in (*ENTRY_VALUES, "snapshot_date", *passthrough_cols)
    )
    return latest.select("registro_ans", *value_cols, *extra_aggs)


def _latest_row_agg(*passthrough_cols: str) -> Column:
    """Aggregate to the latest row, breaking ties by ascending entry values with nulls last."""
    sort_keys = [(-F.unix_date("snapshot_date")).alias("age")]
    for name in ENTRY_VALUES:
        sort_keys += [F.isnull(name).alias(f"no_{name}"), F.col(name)]
    return F.min(F.struct(*sort_keys, "snapshot_date", *passthrough_cols))


def snapshot_to_upserts(snapshot: DataFrame) -> DataFrame:
    """Convert snapshot rows with a non-null key to upserts for the cumulative insurer table."""
    seen_date_cols = (
        F.col("snapshot_date").alias(name) for name in ("first_seen", "last_seen")
    )
    return clean_snapshot_rows(snapshot).select(*INSURER_COLUMNS, *seen_date_cols)


def combine_sightings(rows: DataFrame) -> DataFrame:
    """Return each key's latest entry with its ``first_seen`` and ``last_seen`` dates."""
    snapshot_rows = rows.withColumnRenamed("last_seen", "snapshot_date")
    latest = get_latest_entries(snapshot_rows, first_seen=F.min("first_seen"))
    return latest.withColumnRenamed("snapshot_date", "last_seen")


def build_version_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, merging consecutive snapshots where a key's values are the same.

    ``valid_to`` is exclusive: the date of the first snapshot after the version, or null if none.
    """
    key_window = Window.partitionBy("registro_ans").orderBy("snapshot_date")
    values = F.struct(*ENTRY_VALUES)
    is_same_version = (
        F.lag("next_date").over(key_window) == F.col("snapshot_date")
    ) & (F.lag(values).over(key_window) == values)
    return (
        deduplicate_snapshots(snapshots)
        .join(F.broadcast(_build_snapshot_calendar(snapshots)), "snapshot_date")
        .withColumn("starts", ~is_same_version.eqNullSafe(True))
        .withColumn("version_no", F.count_if("starts").over(key_window).cast("int"))
        .groupBy("registro_ans", "version_no", *ENTRY_VALUES)
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.max_by("next_date", "snapshot_date").alias("valid_to"),
        )
    )


def _build_snapshot_calendar(snapshots: DataFrame) -> DataFrame:
    """Pair each distinct snapshot date with the following one as ``next_date``."""
    dates = snapshots.agg(F.sort_array(F.collect_set("snapshot_date")).alias("days"))
    return dates.select(
        "days", F.posexplode("days").alias("at", "snapshot_date")
    ).select("snapshot_date", F.get("days", F.col("at") + 1).alias("next_date"))


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the keys added, removed or changed in each snapshot relative to the previous one."""
    key_window = Window.partitionBy("registro_ans").orderBy("version_no")
    values = F.struct(*ENTRY_VALUES)
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    versions = build_version_history(snapshots).withColumns(
        {
            "before": F.when(
                F.lag(valid_to).over(key_window) == valid_from,
                F.lag(values).over(key_window),
            ),
            "succeeded": F.lead(valid_from).over(key_window).eqNullSafe(valid_to),
        }
    )

    def build_change_event(
        date: Column, kind: Column, old: Column, new: Column
    ) -> Column:
        value_cols = [
            entry[name].alias(f"{prefix}_{label}")
            for prefix, entry in (("old", old), ("new", new))
            for name, label in _CHANGE_LABELS.items()
        ]
        return F.struct(
            date.alias("snapshot_date"),
            "registro_ans",
            kind.alias("change_kind"),
            *value_cols,
        )

    previous_values = F.col("before")
    null_values = F.when(F.lit(False), values)
    upsert_event = build_change_event(
        valid_from,
        F.when(previous_values.isNull(), "added").otherwise("changed"),
        previous_values,
        values,
    )
    delete_event = build_change_event(
        F.when(~F.col("succeeded"), valid_to), F.lit("removed"), values, null_values
    )
    earliest_date = snapshots.agg(F.min("snapshot_date")).scalar()
    return versions.select(F.inline(F.array(upsert_event, delete_event))).filter(
        F.col("snapshot_date") > earliest_date
    )


def join_versions_as_of(totals: DataFrame, versions: DataFrame) -> DataFrame:
    """Left join each total to the registry version valid on the last day of its quarter."""
    join_condition = (
        (F.col("reg_ans") == F.col("registro_ans"))
        & (F.col("valid_from") <= quarter_end())
        & (F.col("valid_to").isNull() | (F.col("valid_to") > quarter_end()))
    )
    return totals.join(versions, join_condition, "left").select(
        *totals.columns, *ENTRY_VALUES, "valid_from"
    )
