"""Schemas for the two published tables and their link table."""

from collections.abc import Mapping
from dataclasses import dataclass

from claimbook.functions.money import MONEY_TYPE


@dataclass(frozen=True)
class TextLimit:
    """A text column's maximum length in code points, and the violation code for exceeding it."""

    length: int
    violation: str


@dataclass(frozen=True)
class TableSpec:
    """A published table: its name, its key, and each column's text limit or SQL type."""

    name: str
    key: str
    columns: Mapping[str, TextLimit | str]

    def sql_types(self, units_per_character: int = 1) -> dict[str, str]:
        """Map columns to SQL types, scaling varchar lengths by the store's units per code point."""
        return {
            name: (
                spec
                if isinstance(spec, str)
                else f"varchar({spec.length * units_per_character})"
            )
            for name, spec in self.columns.items()
        }

    def per_portal(self) -> "TableSpec":
        """Return a multi-portal version of this spec, with the key unique per ``portal_id``."""
        return TableSpec(self.name, self.key, {"portal_id": "bigint", **self.columns})


# The names, types and lengths that the query service expects.
INSURERS = TableSpec(
    "operadoras",
    key="registro_ans",
    columns={
        "registro_ans": TextLimit(20, "long_key"),
        "cnpj": TextLimit(14, "long_cnpj"),
        "razao_social": TextLimit(255, "long_name"),
        "uf": TextLimit(2, "long_uf"),
    },
)
STATISTICS = TableSpec(
    "despesas_estatisticas",
    key="id",
    columns={
        "id": "bigint",
        "razao_social": TextLimit(255, "long_name"),
        "uf": TextLimit(2, "long_uf"),
        "total_despesas": MONEY_TYPE,
        "media_trimestral": MONEY_TYPE,
        "desvio_padrao": MONEY_TYPE,
    },
)
LINKS = TableSpec(
    "vinculos",
    key="id",
    columns={
        "id": "bigint",
        "registro_ans": "string",
        "razao_social": "string",
        "uf": "string",
        "observations": "bigint",
        "valor_despesas": MONEY_TYPE,
        "listed": "boolean",
        "cnpj": "string",
    },
)
