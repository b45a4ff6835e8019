"""Helpers for combining multiple results or parameter variants in one DataFrame."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_with_label(tables: Mapping[Any, DataFrame], label_col: str) -> DataFrame:
    """Union tables with the same columns by name, prepending each table's key as column ``label_col``."""
    labelled = [
        table.select(F.lit(key).alias(label_col), "*") for key, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def explode_variants(df: DataFrame, variants: Sequence[Mapping[str, Any]]) -> DataFrame:
    """Emit each row once per variant, adding the variant's values or expressions as columns, without a shuffle."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in variant.items()])
        for variant in variants
    ]
    return df.select("*", F.inline(F.array(*structs)))


def map_lookup(key_col: str, mapping: Mapping[Any, Any]) -> Column:
    """Look up the value of ``key_col`` in a small literal map, returning null for missing keys."""
    return F.try_element_at(
        F.create_map(*[F.lit(part) for entry in mapping.items() for part in entry]),
        F.col(key_col),
    )
