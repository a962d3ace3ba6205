"""Dictionary encoding of baskets, owners and products as integer codes."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnull,
    lit,
    posexplode,
    when,
)

from pannier.operators.joins import HotKeys, join_products, union_all
from pannier.operators.numbering import number_rows


class EntityType(NamedTuple):
    """A dictionary-encoded entity type: its name, string value column and integer code column."""

    name: str
    value: str
    code: str

    @property
    def table(self) -> str:
        return f"{self.name}_codes"


BASKET = EntityType("basket", "basket_key", "basket_id")
OWNER = EntityType("owner", "owner_key", "user_id")
PRODUCT = EntityType("product", "product", "product_id")
ALL_ENTITY_TYPES = (BASKET, OWNER, PRODUCT)

# Maps each entity type to a lookup table with its value and code columns.
Dictionaries = dict[EntityType, DataFrame]


def build_dictionaries(
    line_items: DataFrame, entity_types: Sequence[EntityType] = ALL_ENTITY_TYPES
) -> Dictionaries:
    """Number each entity type's distinct values from 0 in code point order, with line item counts in `n_lines`.

    All entity types share one scan, one aggregation and one sort. The values must not be null.
    """
    values = line_items.select(
        posexplode(array(*(entity.value for entity in entity_types))).alias(
            "kind", "value"
        )
    )
    value_counts = values.groupBy("kind", "value").agg(count("*").alias("n_lines"))
    entries = number_rows(value_counts, ["value"], "id", within="kind")
    return {
        entity: entries.filter(col("kind") == index).select(
            col("value").alias(entity.value), col("id").alias(entity.code), "n_lines"
        )
        for index, entity in enumerate(entity_types)
    }


def next_available_code(codes: DataFrame, entity: EntityType) -> int:
    return codes.agg(coalesce(F.max(entity.code) + 1, lit(0))).first()[0]


def assign_new_codes(
    dictionaries: Dictionaries,
    line_items: DataFrame,
    start_codes: Mapping[EntityType, int] | None = None,
) -> Dictionaries:
    """Return codes for unseen values in `line_items`, continuing from each entity type's maximum code.

    If `start_codes` supplies the next available codes, the dictionaries only need the entries `line_items` may use.
    """
    unseen_values = union_all(
        line_items.select(entity.value)
        .distinct()
        .join(codes, entity.value, "left_anti")
        .select(lit(entity.name).alias("kind"), col(entity.value).alias("value"))
        for entity, codes in dictionaries.items()
    )
    entries = number_rows(unseen_values, ["value"], "id", within="kind")
    new_codes = {}
    for entity, codes in dictionaries.items():
        start_code = (
            start_codes[entity] if start_codes else next_available_code(codes, entity)
        )
        new_codes[entity] = entries.filter(col("kind") == entity.name).select(
            col("value").alias(entity.value),
            (col("id") + start_code).alias(entity.code),
        )
    return new_codes


def union_dictionaries(dictionaries: Dictionaries) -> DataFrame:
    """Union all dictionaries into one `(kind, value, id, ...)` table."""
    return union_all(
        codes.withColumnsRenamed({entity.value: "value", entity.code: "id"}).select(
            lit(entity.name).alias("kind"), "*"
        )
        for entity, codes in dictionaries.items()
    )


def encode(df: DataFrame, dictionaries: Dictionaries, hot_keys: HotKeys) -> DataFrame:
    """Add each dictionary's code column, with null for values missing from the dictionary."""
    encoded_df = df
    for entity, codes in dictionaries.items():
        codes = codes.select(entity.value, entity.code)
        if entity == PRODUCT:
            encoded_df = join_products(encoded_df, codes, "left")
        else:
            encoded_df = hot_keys.join(encoded_df, codes, [entity.value], "left")
    return encoded_df.select(*df.columns, *(entity.code for entity in dictionaries))


def compare_dictionaries(old: Dictionaries, new: Dictionaries) -> DataFrame:
    """Join old and new entries on entity type and value, and label each `added`, `dropped`, `moved` or `same`."""
    change_type = (
        when(isnull("old_id"), "added")
        .when(isnull("new_id"), "dropped")
        .when(col("old_id") != col("new_id"), "moved")
        .otherwise("same")
    )
    old_entries = union_dictionaries(old).select(
        "kind", "value", col("id").alias("old_id")
    )
    new_entries = union_dictionaries(new).select(
        "kind", "value", col("id").alias("new_id")
    )
    return old_entries.join(new_entries, ["kind", "value"], "full").withColumn(
        "change", change_type
    )
