"""Aggregation at multiple named grains using grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_at_grains(
    df: DataFrame, grains: Mapping[str, Sequence[str]], **aggregates: Column
) -> DataFrame:
    """Group by each grain's columns in one pass. Columns outside a row's ``grain`` are null."""
    columns = list(dict.fromkeys(name for keys in grains.values() for name in keys))

    def get_grouping_id(keys: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in keys
        )

    grain = F.coalesce(
        *(
            F.when(F.grouping_id() == get_grouping_id(keys), name)
            for name, keys in grains.items()
        )
    )
    return (
        df.groupingSets([list(keys) for keys in grains.values()], *columns)
        .agg(
            grain.alias("grain"),
            *(value.alias(name) for name, value in aggregates.items())
        )
        .select("grain", *columns, *aggregates)
    )
