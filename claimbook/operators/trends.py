"""Time-series and market-level metrics over quarterly totals.

Each insurer has at most one total per quarter, and the number of quarters is bounded, so
per-insurer windows are small and per-period aggregates are safe to broadcast.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimbook.functions.cnpj import cnpj_root, digits_only
from claimbook.functions.money import MONEY_TYPE, safe_divide, wide_money_sum
from claimbook.functions.periods import PERIOD_COLUMNS, period_from_index, quarter_index
from claimbook.operators.claims import INSURER_QUARTER_KEY, consolidate
from claimbook.operators.grains import aggregate_at_grains
from claimbook.operators.report import WINDOW_QUARTERS

# Expense account codes start with this digit; their balances are year-to-date.
EXPENSE_CLASS = "4"

_DASHBOARD_GRAINS = {
    "state_quarter": ("uf", "ano", "trimestre"),
    "state_year": ("uf", "ano"),
    "state": ("uf",),
    "quarter": ("ano", "trimestre"),
    "year": ("ano",),
    "all": (),
}


def ytd_to_quarterly_expenses(ledger: DataFrame) -> DataFrame:
    """Convert year-to-date balances to quarterly expenses; null after a missing quarter."""
    balances = consolidate(ledger.filter(F.col("cd_conta").startswith(EXPENSE_CLASS)))
    balance = F.col("valor_despesas")
    quarter = F.col("trimestre")
    year_window = Window.partitionBy("reg_ans", "ano").orderBy(quarter)
    expense = F.when(quarter == 1, balance).when(
        F.lag(quarter).over(year_window) == quarter - 1,
        balance - F.lag(balance).over(year_window),
    )
    return balances.select(
        *INSURER_QUARTER_KEY,
        balance.alias("year_to_date"),
        expense.cast(MONEY_TYPE).alias("quarter_expense"),
    )


def compute_yoy_growth(totals: DataFrame) -> DataFrame:
    """Compute each quarter's year-over-year growth per insurer and across comparable insurers."""
    total = F.col("valor_despesas")
    prior_year_total = F.col("year_before")
    yoy_window = Window.partitionBy("reg_ans", "trimestre").orderBy("ano")
    has_prior_year = F.lag("ano").over(yoy_window) == F.col("ano") - 1
    insurer_growth = totals.withColumn(
        "year_before", F.when(has_prior_year, F.lag(total).over(yoy_window))
    ).withColumn("growth", safe_divide(total - prior_year_total, prior_year_total))
    market_growth = (
        insurer_growth.filter(prior_year_total > 0)
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            safe_divide(F.sum(total - prior_year_total), F.sum(prior_year_total)).alias(
                "market_growth"
            )
        )
    )
    return insurer_growth.join(
        F.broadcast(market_growth), list(PERIOD_COLUMNS), "left"
    ).select(*insurer_growth.columns, "market_growth")


def find_filing_gaps(totals: DataFrame, registry: DataFrame) -> DataFrame:
    """Find missing quarter ranges from each registered insurer's first filing to the latest period."""
    latest_quarter = totals.agg(F.max(quarter_index())).scalar()
    registry_keys = registry.select(
        F.col("registro_operadora").alias("reg_ans")
    ).distinct()
    registered_totals = totals.join(registry_keys, "reg_ans", "left_semi")
    next_filed_quarter = F.lead(quarter_index()).over(
        Window.partitionBy("reg_ans").orderBy(*PERIOD_COLUMNS)
    )
    gap_start, gap_end = F.col("first"), F.col("last")
    return (
        registered_totals.select(
            "reg_ans",
            (quarter_index() + 1).alias("first"),
            next_filed_quarter.alias("resumed"),
        )
        .withColumn("last", F.coalesce(F.col("resumed") - 1, latest_quarter))
        .filter(gap_start <= gap_end)
        .select(
            "reg_ans",
            *period_from_index(gap_start, "from_"),
            *period_from_index(gap_end, "to_"),
            (gap_end - gap_start + 1).alias("quarters"),
            F.col("resumed").isNull().alias("ongoing"),
        )
    )


def find_insurers_above_mean(
    totals: DataFrame, quarters: int = WINDOW_QUARTERS, min_quarters: int = 2
) -> DataFrame:
    """Find insurers above the exact period mean in ``min_quarters`` or more of the latest ``quarters``."""
    total = F.col("valor_despesas")
    market_totals = (
        totals.groupBy(*PERIOD_COLUMNS)
        .agg(F.sum(total).alias("market_total"), F.count("*").alias("filers"))
        .orderBy(quarter_index().desc())
        .limit(quarters)
    )
    is_above_mean = total * F.col("filers") > F.col("market_total")
    return (
        totals.join(F.broadcast(market_totals), list(PERIOD_COLUMNS))
        .groupBy("reg_ans")
        .agg(
            F.count_if(is_above_mean).cast("int").alias("quarters_above"),
            F.count("*").cast("int").alias("quarters_filed"),
            wide_money_sum(total).alias("valor_despesas"),
        )
        .filter(F.col("quarters_above") >= min_quarters)
    )


def find_median_outliers(
    totals: DataFrame, factor: int = 10, min_quarters: int = 4
) -> DataFrame:
    """Find totals at least ``factor`` times above or below the insurer's exact median."""
    total = F.col("valor_despesas")
    median = F.col("median_despesas")
    quarter_count = F.col("filed")
    insurer_window = Window.partitionBy("reg_ans")
    is_median_row = (F.col("place") * 2).between(quarter_count, quarter_count + 2)
    exact_median = F.avg(F.when(is_median_row, total)).over(insurer_window)
    direction = F.when(total >= median * factor, "high").when(
        total * factor <= median, "low"
    )
    return (
        totals.withColumn("place", F.row_number().over(insurer_window.orderBy(total)))
        .withColumn("filed", F.count("*").over(insurer_window))
        .filter(quarter_count >= min_quarters)
        .withColumn("median_despesas", exact_median.cast("decimal(19,3)"))
        .select(*INSURER_QUARTER_KEY, total, median, direction.alias("direction"))
        .filter((median > 0) & F.col("direction").isNotNull())
    )


def compute_concentration_by_state(observations: DataFrame) -> DataFrame:
    """Compute the largest market share and Herfindahl-Hirschman index per state and quarter.

    Branches sharing a CNPJ root count as one company. The maximum index is 10,000 (a monopoly).
    """
    expenses = F.col("expenses")
    total = F.sum("expenses")
    squared_shares = safe_divide(F.sum(F.pow(expenses, 2)), F.pow(total, 2))
    return (
        observations.groupBy(
            "uf", *PERIOD_COLUMNS, cnpj_root(digits_only(F.col("cnpj")))
        )
        .agg(F.sum("valor_despesas").alias("expenses"))
        .groupBy("uf", *PERIOD_COLUMNS)
        .agg(
            F.count("*").alias("companies"),
            wide_money_sum(expenses).alias("despesas_totais"),
            safe_divide(F.max(expenses), total).alias("largest_share"),
            F.round(squared_shares * 10_000).cast("int").alias("concentration_index"),
        )
    )


def rollup_by_state_and_period(observations: DataFrame) -> DataFrame:
    """Aggregate the report's observations at every dashboard drill-down grain."""
    return aggregate_at_grains(
        observations,
        _DASHBOARD_GRAINS,
        despesas_totais=wide_money_sum("valor_despesas"),
        observations=F.count("*"),
        insurers=F.count_distinct("reg_ans"),
    )
