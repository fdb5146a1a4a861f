"""DataFrame -> DataFrame building blocks used by the analyses."""

from rillet.operators.aggregate import dataset_shape, frequency, row_count, summarize
from rillet.operators.joins import join_lookup
from rillet.operators.ordering import (
    preview,
    rank_by,
    ranked_top_k,
    running_total,
    sort_by,
    top_k,
    top_n_per_group,
)
from rillet.operators.quality import repeated_rows, spelling_variants
from rillet.operators.quantiles import approx_quantiles, exact_quantiles
from rillet.operators.records import (
    drop_blank,
    pick_fields,
    require_fields,
    require_numeric,
    with_fields,
)
from rillet.operators.relational import filter_thresholds, project, rename_columns, threshold_condition
from rillet.operators.series import least_squares, utc_date

__all__ = [
    "approx_quantiles", "dataset_shape", "drop_blank", "exact_quantiles", "filter_thresholds",
    "frequency", "join_lookup", "least_squares", "pick_fields", "preview", "project", "rank_by",
    "ranked_top_k", "rename_columns", "repeated_rows", "require_fields", "require_numeric",
    "row_count", "running_total", "sort_by", "spelling_variants", "summarize",
    "threshold_condition", "top_k", "top_n_per_group", "utc_date", "with_fields",
]
