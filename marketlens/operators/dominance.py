"""2D dominance (two-sided range) aggregation without a cross join of points and ranges.

A probe (x, y) covers the points with `point.x <= x` and `point.y >= y`. The distinct probe y values
form the leaves of a range tree. Each point contributes to one node per level, each probe's y range
decomposes into a few complete nodes, and within a node the x predicate becomes a running sum. The
cost is O((points + probes) * tree depth).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlens.functions.sql import call, exprs, aliased_columns, only_if
from marketlens.operators.ordered import OrderedScan, running_max, running_sum
from marketlens.storage.scratch import materialize

BITS_PER_LEVEL = 4
THRESHOLD, POINT, PROBE = 0, 1, 2


def dominance_totals(
    points: DataFrame, probes: DataFrame, weight_cols: Sequence[str]
) -> DataFrame:
    """Return the sum of each weight column and `max_y` over the points covered by each distinct probe.

    Both inputs need non-null double columns `x` and `y`. A probe that covers no points gets nulls or is omitted.
    """
    sum_exprs = {name: f"sum({name})" for name in weight_cols}
    probe_events = (
        f"array(struct({PROBE} AS kind, x, y), struct({THRESHOLD} AS kind, 0D AS x, y))"
    )
    events = materialize(
        points.selectExpr(f"{POINT} AS kind", "x", "y", *weight_cols)
        .unionByName(
            probes.selectExpr(f"inline({probe_events})"), allowMissingColumns=True
        )
        .groupBy("kind", "x", "y")
        .agg(*aliased_columns(**sum_exprs))
    )
    num_leaves = events.filter(f"kind = {THRESHOLD}").count()
    level_shifts = range(0, max(num_leaves.bit_length(), 1), BITS_PER_LEVEL)

    # The leaf index is the number of thresholds at or below y. It is null for a point below every threshold.
    leaf_index = running_sum(only_if(f"kind = {THRESHOLD}", "1"))
    leaf_events = (
        OrderedScan.of(events, [], ["y", "kind", "x"]).add(leaf=leaf_index).rows()
    )
    nodes = f"if(kind = {POINT}, array(shiftright(leaf, shift)), {_covered_nodes(num_leaves)})"
    node_events = (
        leaf_events.filter(f"leaf IS NOT NULL AND kind != {THRESHOLD}")
        .withColumns(exprs(shift=f"explode({call('array', map(str, level_shifts))})"))
        .withColumns(
            exprs(node=f"explode({nodes})", probe_y=only_if(f"kind = {PROBE}", "y"))
        )
        .groupBy("shift", "node", "x", "kind", "probe_y")
        .agg(
            *aliased_columns(
                **sum_exprs, max_y=f"max({only_if(f'kind = {POINT}', 'y')})"
            )
        )
    )

    running_totals = {f"total_{name}": running_sum(name) for name in weight_cols}
    scan = OrderedScan.of(node_events, ["shift", "node"], ["x", "kind", "probe_y"])
    partial_totals = (
        scan.add(**running_totals, highest=running_max("max_y"))
        .rows()
        .filter(f"kind = {PROBE}")
    )
    return partial_totals.groupBy("x", *aliased_columns(y="probe_y")).agg(
        *aliased_columns(
            **{name: f"sum(total_{name})" for name in weight_cols}, max_y="max(highest)"
        )
    )


def _covered_nodes(num_leaves: int) -> str:
    """Return SQL for the right siblings, at the current level, of the node containing a probe's last uncovered leaf."""
    excluded_node = "shiftright(leaf - 1, shift)"
    last_sibling = f"least({excluded_node} | {2**BITS_PER_LEVEL - 1}, shiftright({num_leaves}L, shift))"
    return only_if(
        f"{excluded_node} < {last_sibling}",
        f"sequence({excluded_node} + 1, {last_sibling})",
    )
