"""General-purpose DataFrame operators that are robust to heavily skewed keys."""

from sparkmart.operators.asof import asof_join
from sparkmart.operators.graphs import connected_components, follow_chains
from sparkmart.operators.lookups import join_lookup
from sparkmart.operators.medians import exact_medians
from sparkmart.operators.projections import blank_to_null, select_except, with_scalar
from sparkmart.operators.proximity import nearby_pairs, proximity_clusters
from sparkmart.operators.ranking import deduplicate, top_per_group
from sparkmart.operators.reshape import column_values, group_by_first, pivot, unpivot
from sparkmart.operators.series import date_spine, generate_series
from sparkmart.operators.unions import concat_frames, union_relations

__all__ = [
    "asof_join",
    "blank_to_null",
    "column_values",
    "concat_frames",
    "connected_components",
    "date_spine",
    "deduplicate",
    "exact_medians",
    "follow_chains",
    "generate_series",
    "group_by_first",
    "join_lookup",
    "nearby_pairs",
    "pivot",
    "proximity_clusters",
    "select_except",
    "top_per_group",
    "union_relations",
    "unpivot",
    "with_scalar",
]
