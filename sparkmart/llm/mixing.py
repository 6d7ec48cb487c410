"""Sample corpus sources to match target mixture weights within a token budget."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.functions.columns import as_column, names_except, quoted
from sparkmart.operators.lookups import join_lookup
from sparkmart.runtime.scratch import Scratch, spill


@dataclass(frozen=True)
class MixLevel:
    """One level of the mixture hierarchy: a grouping column and each node's weight relative to its siblings.

    Weights are keyed by node name, or by full path to apply under a single parent. Unlisted nodes,
    including null ones, use ``default``. A weight of 0 excludes the entire subtree.
    """

    column: Column | str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0


def mix_sources(
    docs: DataFrame,
    levels: Sequence[MixLevel],
    token_count: Column | str,
    *,
    budget: int | None = None,
    share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Return the sampled rows with ``n_tokens``, once per zero-based ``epoch`` in which they appear.

    The token ``budget`` (by default, ``share`` of all tokens) is allocated top-down by weight. A leaf's
    capacity is its token count times ``max_epochs``. Budget beyond a node's capacity is redistributed to its
    siblings by weight, and returns to its ancestors only once the siblings are also at capacity. If the
    budget exceeds the total capacity, all available data is used.

    Each epoch is a seeded permutation of a leaf's documents, and the leaf contributes the prefix of its epochs
    closest to its budget. Documents are never truncated. To avoid a full sort, a leaf's ``n`` rows are
    aggregated into about ``sqrt(n)`` buckets; only the bucket totals and the bucket containing the cutoff are sorted.

    A null name is treated as a regular node. Rows with a null, zero or negative token count are excluded.
    Within a leaf, rows with the same id (including null) are selected or dropped together. The result is
    independent of row order and partitioning. Empty input produces empty output.
    """
    weights = [
        weight
        for level in levels
        for weight in (*level.weights.values(), level.default)
    ]
    if not levels or max_epochs < 1 or min(*weights, share, budget or 0) < 0:
        raise ValueError(
            "a mix needs a level and an epoch, and no weight, share or budget may be negative"
        )
    path = F.array([as_column(level.column).cast("string") for level in levels])
    columns = (
        F.struct("*"),
        quoted(id_column),
        path,
        as_column(token_count).cast("bigint"),
    )
    rows = docs.select(*columns).toDF("doc", "id", "path", "tokens")
    with Scratch() as scratch:
        doc_sizes = scratch.spill(rows.drop("doc")).filter(F.col("tokens") > 0)
        leaf_totals = scratch.spill(
            doc_sizes.groupBy("path").agg(
                F.sum("tokens").alias("supply"), F.count("*").alias("rows")
            )
        )
        leaves = _allocate_leaf_budgets(
            leaf_totals, levels, budget, share, max_epochs
        ).select(
            "path",
            F.expr("budget div supply").alias("epochs"),
            (F.col("budget") % F.col("supply")).alias("rest"),
            F.ceil(F.sqrt("rows")).alias("slices"),
        )
        leaves = scratch.spill(leaves)
        plan = spill(
            leaves.join(_cuts(doc_sizes, leaves, seed), "path", "left").select(
                "path", "epochs", "cut"
            )
        )
    n_copies = F.col("epochs") + F.when(
        _shuffle_key(seed) <= F.col("cut"), 1
    ).otherwise(0)
    epochs = F.when(
        (n_copies > 0) & (F.col("tokens") > 0),
        F.sequence(F.lit(0), n_copies.cast("int") - 1),
    )
    sampled = join_lookup(rows, plan, "path").select(
        "doc", "tokens", F.explode(epochs).alias("epoch")
    )
    passthrough_columns = [
        F.col("doc")[name].alias(name)
        for name in names_except(docs.columns, ["n_tokens", "epoch"])
    ]
    return sampled.select(
        *passthrough_columns, F.col("tokens").alias("n_tokens"), "epoch"
    )


def _allocate_leaf_budgets(
    leaf_totals: DataFrame,
    levels: Sequence[MixLevel],
    budget: int | None,
    share: float,
    max_epochs: int,
) -> DataFrame:
    """Add each leaf's ``budget``, allocating top-down from the root one level at a time."""
    weights = [_node_weight(level, depth) for depth, level in enumerate(levels)]
    leaves = leaf_totals.filter(F.array_min(F.array(weights)) > 0)
    total_budget = (
        F.lit(budget)
        if budget is not None
        else leaf_totals.select(F.round(F.sum("supply") * share)).scalar()
    )
    parents = None
    for depth, weight in enumerate(weights):
        nodes = leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
        nodes = nodes.agg((F.sum("supply") * max_epochs).alias("capacity"))
        nodes = nodes.withColumns(
            {"weight": weight, "parent": F.slice("path", 1, depth)}
        )
        if parents is None:
            parents = _allocate_child_budgets(nodes.withColumn("total", total_budget))
        else:
            parents = _allocate_child_budgets(
                nodes.join(parents.toDF("parent", "total"), "parent")
            )
    return leaves.join(parents, "path")


def _node_weight(level: MixLevel, depth: int) -> Column:
    by_name = {
        key: weight
        for key, weight in level.weights.items()
        if not isinstance(key, tuple)
    }
    by_path = {
        key: weight for key, weight in level.weights.items() if isinstance(key, tuple)
    }
    weight = F.lit(float(level.default))
    if by_name:
        name_map = F.create_map(
            [
                F.lit(item)
                for key, value in by_name.items()
                for item in (str(key), float(value))
            ]
        )
        weight = F.coalesce(name_map[F.col("path")[depth]], weight)
    if by_path:
        path_map = F.create_map(
            [
                F.lit(item)
                for key, value in by_path.items()
                for item in (list(key), float(value))
            ]
        )
        weight = F.coalesce(path_map[F.slice("path", 1, depth + 1)], weight)
    return weight


def _allocate_child_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's ``total`` into integer budgets by weighted water-filling, capped at each child's capacity.

    Siblings saturate in order of capacity per unit weight. Each node's candidate rate is the remaining tokens
    per unit weight if all preceding siblings are saturated. The maximum rate is the one that exhausts the total.
    """
    capacity = F.col("capacity")
    weight = F.col("weight")
    sibling_window = Window.partitionBy("parent").orderBy(capacity / weight, "path")
    preceding_window = sibling_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = sibling_window.rowsBetween(Window.unboundedPreceding, 0)
    reverse_window = Window.partitionBy("parent").orderBy(
        (capacity / weight).desc(), F.desc("path")
    )
    rate = (
        F.col("total") - F.zeroifnull(F.sum(capacity).over(preceding_window))
    ) / F.sum(weight).over(reverse_window)
    nodes = nodes.withColumn("proposal", rate)
    nodes = nodes.withColumn(
        "due",
        F.least(
            capacity, weight * F.max("proposal").over(Window.partitionBy("parent"))
        ),
    )
    rounded_budget = F.round(F.sum("due").over(running_window)) - F.round(
        F.zeroifnull(F.sum("due").over(preceding_window))
    )
    return nodes.select(
        "path", F.least(rounded_budget.cast("bigint"), capacity).alias("budget")
    )


def _shuffle_key(seed: int) -> Column:
    """Return a document's seeded sort key for the partial epoch that follows its leaf's full epochs."""
    return F.xxhash64(F.lit(seed), "epochs", "id")


def _cuts(doc_sizes: DataFrame, leaves: DataFrame, seed: int) -> DataFrame:
    """Compute each leaf's ``cut``, the inclusive sort key cutoff for its partial epoch."""
    keyed = join_lookup(doc_sizes, leaves.filter(F.col("rest") > 0), "path").withColumn(
        "place", _shuffle_key(seed)
    )
    keyed = keyed.withColumn(
        "slice", F.floor((F.col("place") / 2.0**64 + 0.5) * F.col("slices"))
    )
    tokens, remaining = F.col("tokens"), F.col("rest")

    def compute_remaining_budget(df: DataFrame, order_column: str) -> DataFrame:
        totals = df.groupBy("path", "rest", order_column).agg(
            F.sum("tokens").alias("tokens")
        )
        return totals.withColumn(
            "rest",
            remaining
            + tokens
            - F.sum(tokens).over(Window.partitionBy("path").orderBy(order_column)),
        )

    cutoff_buckets = (
        compute_remaining_budget(keyed, "slice")
        .filter((remaining > 0) & (remaining <= tokens))
        .drop("tokens")
    )
    candidates = compute_remaining_budget(
        keyed.drop("rest").join(cutoff_buckets, ["path", "slice"]), "place"
    )
    first_excluded_key = F.min(F.when(tokens > 2 * remaining, F.col("place")))
    return candidates.groupBy("path").agg(
        F.coalesce(first_excluded_key - 1, F.max("place")).alias("cut")
    )
