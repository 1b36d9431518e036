"""The insurer report: quarterly totals joined to the registry and summarised by name and state."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions.money import from_cents, money_sum, rounded_mean
from claimbook.functions.periods import PERIOD_COLUMNS, period_from_index, quarter_index
from claimbook.operators.registry import with_cnpj_check
from claimbook.scaling.joins import lookup_join
from claimbook.scaling.numbering import rank_descending

REPORT_KEY = ("razao_social", "uf")
REPORT_METRICS = ("total_despesas", "media_trimestral", "desvio_padrao")
WINDOW_QUARTERS = 3

_INTEGER_DECIMAL_TYPE = "decimal(19,0)"


def prepare_report_entries(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select the registry columns for the report, renaming the join key to match the ledger."""
    join_key = F.col("registro_ans").alias("reg_ans")
    return with_cnpj_check(entries).select(
        *by, join_key, "cnpj", *REPORT_KEY, "cnpj_valido"
    )


def enrich(totals: DataFrame, entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Join quarterly totals to all registry entries with an exact key match.

    A key has at most one total per quarter, so the output grows linearly even with a skewed
    registry key. Adaptive query execution splits the skewed partitions.
    """
    return totals.join(prepare_report_entries(entries, by), [*by, "reg_ans"]).select(
        *by,
        "reg_ans",
        "cnpj",
        *REPORT_KEY,
        *PERIOD_COLUMNS,
        "valor_despesas",
        "cnpj_valido",
    )


def is_reportable() -> Column:
    """Check whether an entry has a valid tax ID and a non-null name and state."""
    return (
        F.col("cnpj_valido")
        & F.col("razao_social").isNotNull()
        & F.col("uf").isNotNull()
    )


def observations(
    totals: DataFrame, entries: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the enriched quarterly totals that are eligible for the report."""
    return enrich(totals, entries, by).filter(is_reportable())


def build_expense_report(
    totals: DataFrame, entries: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the sum, mean and standard deviation of quarterly totals per name and state.

    Registrations sharing both are combined. Zero totals are included; missing quarters are not.
    """
    return summarize(observations(totals, entries, by), [*by, *REPORT_KEY])


def summarize(df: DataFrame, keys: Sequence[str], **extra_aggs: Column) -> DataFrame:
    """Compute exact sum, mean and sample stddev of ``valor_despesas``, rounded half-up to cents."""
    cents = (F.col("valor_despesas") * 100).cast(_INTEGER_DECIMAL_TYPE)
    moments = df.groupBy(*keys).agg(
        money_sum("valor_despesas").alias("total_despesas"),
        F.count("*").alias("n"),
        F.sum(cents * cents).alias("squares"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    mean = rounded_mean(F.col("total_despesas"), F.col("n"))
    metrics = _with_stddev(moments).withColumn("media_trimestral", mean)
    return metrics.select(*keys, *REPORT_METRICS, *extra_aggs)


def _with_stddev(moments: DataFrame) -> DataFrame:
    """Add the sample standard deviation, ``desvio_padrao``, using integer arithmetic on cents.

    ``stddev_samp`` uses doubles, so its last digits depend on row order. That makes rounding
    non-deterministic when the result falls on half a cent, as it can for (x, 0, 0, 0).
    """
    intermediates = moments.selectExpr(
        "*",
        f"(total_despesas * 100)::{_INTEGER_DECIMAL_TYPE} AS total",
        "greatest(n - 1, 1) AS freedom",
        "total div n AS whole",
        "total % n AS rest",
        # Four times the sum of squared deviations, rounded down. Splitting the mean into a
        # quotient and remainder keeps every product within 38 digits.
        "4 * (squares - whole * (total + rest)) - (4 * rest * rest + n - 1) div n AS spread",
        # Estimate the floor of the stddev in doubles, then correct it using the exact residual.
        "floor(sqrt(spread::double / freedom / 4)) AS guess",
        f"spread - guess::{_INTEGER_DECIMAL_TYPE} * guess * freedom * 4 AS excess",
        "guess + floor(excess::double / freedom / 4 / (2 * guess + 1)) AS root",
        f"root + int(spread >= (2 * root + 1)::{_INTEGER_DECIMAL_TYPE} * (2 * root + 1) * freedom) AS rounded",
    )
    return intermediates.select(
        *moments.columns, from_cents(F.col("rounded")).alias("desvio_padrao")
    )


def filter_latest_quarters(
    totals: DataFrame, num_quarters: int = WINDOW_QUARTERS
) -> DataFrame:
    """Filter totals to the latest ``num_quarters`` periods present in the data."""
    periods = (
        totals.select(*PERIOD_COLUMNS)
        .distinct()
        .orderBy(quarter_index().desc())
        .limit(num_quarters)
    )
    return totals.join(F.broadcast(periods), list(PERIOD_COLUMNS), "left_semi")


def rolling_reports(
    totals: DataFrame, entries: DataFrame, num_quarters: int = WINDOW_QUARTERS
) -> DataFrame:
    """Build a ranked report over the ``num_quarters`` calendar quarters ending at each period."""
    window_ends = F.sequence(quarter_index(), quarter_index() + (num_quarters - 1))
    # Safe to broadcast: there is at most one row per calendar quarter.
    periods = F.broadcast(totals.select(*PERIOD_COLUMNS).distinct())
    windowed = (
        observations(totals, entries)
        .select(
            *REPORT_KEY, "valor_despesas", F.explode(window_ends).alias("window_end")
        )
        .select(*period_from_index(F.col("window_end")), *REPORT_KEY, "valor_despesas")
        .join(periods, list(PERIOD_COLUMNS), "left_semi")
    )
    reports = summarize(windowed, [*PERIOD_COLUMNS, *REPORT_KEY])
    ranked = rank_descending(
        reports, "total_despesas", "place", PERIOD_COLUMNS, REPORT_KEY
    )
    return ranked.select(*PERIOD_COLUMNS, *REPORT_KEY, *REPORT_METRICS, "place")


def build_registration_links(
    enriched_totals: DataFrame, statistics: DataFrame, insurers: DataFrame
) -> DataFrame:
    """Map each statistics ``id`` to its source registrations and their expense subtotals.

    ``listed`` flags registrations present in ``insurers``. Totals are joined to statistics on
    state and the untrimmed name stored in ``load_order``.
    """
    subtotals = enriched_totals.groupBy(
        F.col("razao_social").alias("untrimmed"),
        "uf",
        F.col("reg_ans").alias("registro_ans"),
    ).agg(
        F.count("*").alias("observations"),
        money_sum("valor_despesas").alias("valor_despesas"),
    )
    ids = statistics.select(
        "id", *REPORT_KEY, F.col("load_order.razao_social").alias("untrimmed")
    )
    insurer_lookup = insurers.select(
        "registro_ans", F.lit(True).alias("listed"), "cnpj"
    )
    joined = lookup_join(subtotals, ids, ["untrimmed", "uf"]).join(
        insurer_lookup, "registro_ans", "left"
    )
    return joined.fillna({"listed": False}).select(
        "id",
        "registro_ans",
        *REPORT_KEY,
        "observations",
        "valor_despesas",
        "listed",
        "cnpj",
    )
