"""Build each portal's initial dashboard view from the published tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.operators.rankings import RANKING_SIZE, build_group_summaries
from claimbook.operators.serving import get_first_pages


def build_portal_dashboards(
    portals: DataFrame,
    insurers: DataFrame,
    quarantined: DataFrame,
    statistics: DataFrame,
) -> DataFrame:
    """Return one row per portal. With no published data, metrics are 0 and arrays are empty."""
    portal_key = ["portal_id"]
    panels = (
        insurers.groupBy(*portal_key).agg(F.count("*").alias("insurers_total")),
        quarantined.groupBy(*portal_key).agg(
            F.count("*").alias("insurers_quarantined")
        ),
        get_first_pages(insurers, portal_key),
        build_group_summaries(statistics, portal_key),
    )
    dashboards = portals.select(*portal_key).distinct()
    for panel in panels:
        dashboards = dashboards.join(panel, portal_key, "left")
    array_columns = ("first_page", f"top_{RANKING_SIZE}_operadoras")
    metric_columns = (
        "insurers_total",
        "insurers_quarantined",
        "total_despesas",
        "media_geral",
    )
    return dashboards.withColumns(
        {name: F.coalesce(name, F.array()) for name in array_columns}
        | {name: F.zeroifnull(name) for name in metric_columns}
    )
