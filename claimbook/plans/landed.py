"""Landing zone tables and the unpersisted derived DataFrames shared by multiple jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimbook.operators import limits
from claimbook.operators.claims import DEFAULT_RULES, ClaimRules, consolidate
from claimbook.operators.discovery import listed_archives, page_links
from claimbook.operators.registry import repair_entries
from claimbook.operators.report import build_expense_report
from claimbook.sources.tables import read_table
from claimbook.workspace import checkpointed


@dataclass(frozen=True)
class LandingZone:
    """An input data directory and the claim ``rules`` applied to its ledger."""

    spark: SparkSession
    data_dir: str
    rules: ClaimRules = DEFAULT_RULES

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def ledger(self) -> DataFrame:
        return self.table("ledger_lines")

    def registry(self) -> DataFrame:
        return self.table("insurer_registry")

    def totals(self) -> DataFrame:
        """Return claim expenses per insurer and quarter."""
        return consolidate(self.ledger(), self.rules)

    def entries(self) -> DataFrame:
        """Return the registry with repaired, untrimmed names."""
        return repair_entries(self.registry())

    def report(self) -> DataFrame:
        return build_expense_report(self.totals(), self.entries())

    def statistics(self) -> DataFrame:
        """Return the valid rows for the statistics table, with ``load_order`` instead of ``id``."""
        return limits.accepted(limits.validate_statistics(self.report()))

    def insurers(self) -> DataFrame:
        """Return the valid rows for the insurer table."""
        return limits.accepted(limits.validate_insurers(self.entries()))

    def links(self) -> DataFrame:
        """Extract the links from all listing pages and checkpoint them for repeated traversal."""
        return checkpointed(page_links(self.table("listing_pages")))

    def listed_archives(self) -> DataFrame:
        return listed_archives(self.table("portals"), self.links())
