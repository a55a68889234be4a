"""Compute the three-dimensional skyline (Pareto frontier) of each group.

No pairwise comparison is needed. Sorted by cost, a point is dominated if an earlier one has at
least its score and count. Comparing two counts reduces to a single bit following their common
prefix (Bentley, 1980). Each point is therefore exploded into a few (bit, prefix) groups, and a
range-partitioned running maximum of the score within each group determines dominance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.operators.joins import salted_join
from shelfpulse.operators.ranking import with_running_max
from shelfpulse.session import materialize_with_metrics


def skyline(
    df: DataFrame, keys: Sequence[str], cost_col: str, score_col: str, count_col: str
) -> DataFrame:
    """Return the rows that are not Pareto-dominated by another row with the same ``keys``.

    ``cost_col`` is minimized; ``score_col`` and ``count_col`` are maximized. None may be null, and
    ``count_col`` must be a non-negative integer. ``df`` is read more than once. Groups and their
    skylines may be of any size.
    """
    point_cols = [*keys, cost_col, score_col, count_col]
    points, metrics = materialize_with_metrics(
        df.groupBy(*keys, score_col, count_col).agg(F.min(cost_col).alias(cost_col)),
        top=F.max(count_col),
    )
    num_bits = ((metrics["top"] or 0) + 1).bit_length()
    # Potential dominators use count + 1 so >= becomes >: a 1 bit where the other point has a 0.
    bit_rows = (
        points.selectExpr("*", "explode(array(0, 1)) AS _rival")
        .selectExpr("*", f"explode(sequence(0, {num_bits - 1})) AS _bit")
        .where(f"getbit({count_col} + _rival, _bit) = _rival")
        .selectExpr("*", f"shiftright({count_col} + _rival, _bit + 1) AS _prefix")
    )
    order_by = [cost_col, F.desc(score_col), F.desc(count_col), "_rival"]
    dominator_score = F.expr(f"if(_rival = 1, {score_col}, NULL)")
    with_best_score = with_running_max(
        bit_rows, dominator_score, order_by, [*keys, "_bit", "_prefix"], "_best"
    )
    dominated = with_best_score.where(f"_rival = 0 AND _best >= {score_col}")
    non_dominated = points.join(dominated, point_cols, "left_anti")
    return salted_join(df, non_dominated, point_cols, ["*"], "left_semi").select(
        df.columns
    )
