"""Declarative models that users define with SQL expressions instead of Spark code."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions import safe_divide
from sparkmart.functions.columns import as_column, as_condition, quoted
from sparkmart.operators import column_values, deduplicate
from sparkmart.quality import check_accepted_range
from sparkmart.runtime.scratch import Scratch
from sparkmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RangeRule:
    """A range check on ``value`` for rows matching ``where``. A null bound leaves that side unbounded."""

    value: str
    min_value: str | None = None
    max_value: str | None = None
    where: str | None = None


@dataclass(frozen=True)
class ModelRules:
    """A model definition: filter by ``where``, then deduplicate on ``keys``, keeping the first row by ``order_by``.

    The output has the keys, ``columns``, ``ratios`` (defined as numerator-denominator pairs) and ``range_status``.
    The first key's distinct values are written to a separate table, ``<name>_values``, sorted by ``listing_order``.
    """

    name: str
    keys: Mapping[str, str]
    order_by: str
    columns: Sequence[str]
    range_rule: RangeRule
    ratios: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    where: str | None = None
    listing_order: str = "count(*) desc"


def build_model(
    source_df: DataFrame, rules: ModelRules, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the model's table and ``<name>_values``. ``range_status`` is ``pass``, ``fail`` or ``skipped``."""
    keys = [quoted(name) for name in rules.keys]
    range_rule = rules.range_rule
    keyed_df = source_df.filter(as_condition(rules.where)).withColumns(
        {name: as_column(sql) for name, sql in rules.keys.items()}
    )
    ratios = {name: safe_divide(*operands) for name, operands in rules.ratios.items()}
    with Scratch() as scratch:
        deduplicated_df = scratch.spill(
            deduplicate(keyed_df, keys, rules.order_by).withColumns(
                {**ratios, "_key": F.struct(keys)}
            )
        )
        violations_df = check_accepted_range(
            deduplicated_df,
            range_rule.value,
            range_rule.min_value,
            range_rule.max_value,
            where=range_rule.where,
        )
        flagged_df = deduplicated_df.join(
            violations_df.select("_key", F.lit(True).alias("_fails")), "_key", "left"
        )
        status = (
            F.when(F.col("_fails"), "fail")
            .when(as_condition(range_rule.where), "pass")
            .otherwise("skipped")
        )
        columns = [
            *keys,
            *map(as_column, rules.columns),
            *map(quoted, ratios),
            status.alias("range_status"),
        ]
        model_df = warehouse.replace(rules.name, flagged_df.select(columns))
    warehouse.replace(
        f"{rules.name}_values", column_values(model_df, keys[0], rules.listing_order)
    )
    return model_df
