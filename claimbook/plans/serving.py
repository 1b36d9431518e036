"""Jobs that process query service requests in batch."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.operators import serving
from claimbook.plans.landed import LandingZone
from claimbook.sources.exports import write_json
from claimbook.workspace import Workspace, checkpointed


def search_insurers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the result page and match count for every logged search by name or tax ID.

    The responses are also exported as ``answers_json``.
    """
    landed = LandingZone(spark, data_dir)
    results = checkpointed(
        serving.answer_searches(landed.table("api_requests"), landed.insurers())
    )
    path = Workspace.open(spark, output_dir).path("answers_json")
    write_json(serving.build_search_responses(results), path)
    return results


def lookup_insurers_by_cnpj(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching insurer, or status 404, for every logged tax ID lookup."""
    landed = LandingZone(spark, data_dir)
    return serving.answer_lookups(landed.table("api_requests"), landed.insurers())


def insurer_directory_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_size: int = serving.DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Paginate the full insurer directory and export it as ``pages_json``."""
    pages = serving.paginate_directory(
        LandingZone(spark, data_dir).insurers(), page_size
    )
    path = Workspace.open(spark, output_dir).path("pages_json")
    write_json(serving.build_directory_responses(pages, page_size), path)
    return pages


def search_ignoring_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extra insurers each search term would match if accents and case were ignored."""
    landed = LandingZone(spark, data_dir)
    return serving.compare_accent_insensitive_matches(
        landed.table("api_requests"), landed.insurers()
    )


def cnpj_expense_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly claim expenses for each requested company across all its registrations."""
    landed = LandingZone(spark, data_dir)
    requests = landed.table("api_requests")
    return serving.get_lookup_expenses(requests, landed.insurers(), landed.ledger())
