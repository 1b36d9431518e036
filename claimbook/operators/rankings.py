"""Rankings and the dashboard summary over the expense statistics.

``tie_break`` names the column used to break ties: the published ``id``, or ``load_order``
for statistics that have not been assigned IDs.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.functions.money import (
    floor_at_zero,
    safe_divide,
    rounded_mean,
    wide_money_sum,
)
from claimbook.scaling.numbering import number_rows, top_rows, top_rows_per_group

RANKING_SIZE = 5


def largest_insurers(
    statistics: DataFrame, count: int = RANKING_SIZE, tie_break: str = "id"
) -> DataFrame:
    """Return the top ``count`` rows by total expenses, with their rank in ``place``."""
    ranked = top_rows(statistics, [F.desc("total_despesas"), tie_break], count)
    return ranked.select("place", "razao_social", "uf", "total_despesas")


def largest_states(statistics: DataFrame, count: int = RANKING_SIZE) -> DataFrame:
    """Return the top ``count`` states by total expenses, with their mean per row and row count."""
    state_totals = statistics.groupBy("uf").agg(
        wide_money_sum("total_despesas").alias("despesas_totais"),
        rounded_mean(F.sum("total_despesas"), F.count("*")).alias(
            "media_por_operadora"
        ),
        F.count("*").alias("qtd_operadoras"),
    )
    ranked = top_rows(state_totals, [F.desc("despesas_totais"), "uf"], count)
    return ranked.select("place", *state_totals.columns)


def rank_insurers_by_state(
    statistics: DataFrame, count: int = RANKING_SIZE, tie_break: str = "id"
) -> DataFrame:
    """Return each state's top insurers with their individual and cumulative expense shares."""
    total = F.col("total_despesas")
    top_insurers = top_rows_per_group(
        statistics, ["uf"], [total.desc(), tie_break], count
    )
    state_totals = statistics.groupBy("uf").agg(F.sum(total).alias("state_total"))
    running_total = F.sum(total).over(Window.partitionBy("uf").orderBy("place"))
    return top_insurers.join(state_totals, "uf").select(
        "uf",
        "place",
        "razao_social",
        total,
        safe_divide(total, F.col("state_total")).alias("state_share"),
        safe_divide(running_total, F.col("state_total")).alias("running_share"),
    )


def above_average_deviation(statistics: DataFrame, tie_break: str = "id") -> DataFrame:
    """Rank the rows with an above-average standard deviation, most volatile first."""
    stddev = F.col("desvio_padrao")
    overall = statistics.agg(
        F.struct(F.sum(stddev).alias("total"), F.count(stddev).alias("rows"))
    ).scalar()
    # Multiply instead of dividing to compare against the unrounded mean.
    above_average = statistics.filter(stddev * overall["rows"] > overall["total"])
    ranked = number_rows(above_average, [stddev.desc(), tie_break], "place")
    return ranked.select("place", "razao_social", "uf", stddev, "media_trimestral")


def build_dashboard_summary(
    statistics: DataFrame, count: int = RANKING_SIZE, tie_break: str = "id"
) -> DataFrame:
    """Return one row with the grand total, mean per insurer and top insurers in rank order."""
    top_insurers = largest_insurers(statistics, count, tie_break).agg(
        _collect_top_insurers()
    )
    return statistics.agg(*_summary_aggregates()).withColumn(
        f"top_{count}_operadoras", top_insurers.scalar()
    )


def build_group_summaries(statistics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarise each ``by`` group of published statistics as in ``build_dashboard_summary``."""
    ranked = top_rows_per_group(
        statistics, by, [F.desc("total_despesas"), "id"], RANKING_SIZE
    )
    top_insurers = ranked.groupBy(*by).agg(
        _collect_top_insurers().alias(f"top_{RANKING_SIZE}_operadoras")
    )
    return (
        statistics.groupBy(*by).agg(*_summary_aggregates()).join(top_insurers, list(by))
    )


def build_all_rankings(statistics: DataFrame) -> DataFrame:
    """Union the three ``RANKINGS`` of published statistics, each ranked by ``valor``."""
    top_insurers = top_rows(statistics, [F.desc("total_despesas"), "id"], RANKING_SIZE)
    name = F.col("razao_social")
    null_bigint = F.lit(None).cast("bigint")
    ranking_dfs = (
        top_insurers.select(
            "place", name, "uf", "total_despesas", "media_trimestral", null_bigint
        ),
        largest_states(statistics).select(
            "place",
            F.lit(None),
            "uf",
            "despesas_totais",
            "media_por_operadora",
            "qtd_operadoras",
        ),
        above_average_deviation(statistics).select("*", null_bigint),
    )
    labelled = (
        df.select(F.lit(ranking), "*") for ranking, df in zip(RANKINGS, ranking_dfs)
    )
    columns = (
        "ranking",
        "place",
        "razao_social",
        "uf",
        "valor",
        "media",
        "qtd_operadoras",
    )
    return reduce(DataFrame.union, labelled).toDF(*columns)


def _summary_aggregates() -> list[Column]:
    mean = rounded_mean(F.sum("total_despesas"), F.count("*"))
    total = wide_money_sum("total_despesas").alias("total_despesas")
    return [total, floor_at_zero(mean).alias("media_geral")]


def _collect_top_insurers() -> Column:
    insurer = F.struct("razao_social", "total_despesas").alias("insurer")
    return F.sort_array(F.collect_list(F.struct("place", insurer)))["insurer"]


RANKINGS = {
    "top_insurers": largest_insurers,
    "top_states": largest_states,
    "volatile_insurers": above_average_deviation,
}
