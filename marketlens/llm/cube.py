"""Balanced sampling using the cube method of Deville and Tillé.

Each unit has an inclusion probability. The flight phase updates these probabilities with a zero-mean random walk
that preserves both their sum and their size-weighted sum, until all but at most two are 0 or 1. The target
unit count and total size therefore hold for every sample, not just in expectation.

To scale to strata of any size, the flight phase runs on small hash buckets (cells). Each cell leaves at most two
units undecided. These are regrouped at the next level until a single cell remains, where the landing phase
resolves the last two.
"""

from collections import deque
from itertools import count, product
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.functions.sql import exprs, aliased_columns
from marketlens.llm.tasks import Columns, map_groups
from marketlens.llm.workspace import Workspace, stored
from marketlens.operators.frames import union_all

CELL_SIZE = 1024
ROUNDING_ERROR = 1e-12


def run_flight_phase(
    probabilities: list[float], sizes: list[int], rng: Random
) -> list[float]:
    """Resolve all but at most two inclusion probabilities to 0 or 1. Units must be sorted by ascending size.

    Each step updates the two largest undecided units and the smallest, so large units are resolved early.
    """
    probs = list(probabilities)
    undecided = deque(
        unit for unit, probability in enumerate(probs) if 0 < probability < 1
    )
    while len(undecided) > 2:
        units = large, middle, small = (
            undecided.pop(),
            undecided.pop(),
            undecided.popleft(),
        )
        # The cross product of (1, 1, 1) and the sizes spans the null space of the two constraints.
        direction = (
            sizes[middle] - sizes[small],
            sizes[small] - sizes[large],
            sizes[large] - sizes[middle],
        )
        coefficients = [
            (unit, coef)
            for unit, coef in zip(units, direction if any(direction) else (1, -1, 0))
            if coef
        ]
        max_forward = min(
            ((coef > 0) - probs[unit]) / coef for unit, coef in coefficients
        )
        max_backward = min(
            (probs[unit] - (coef < 0)) / coef for unit, coef in coefficients
        )
        step = (
            max_forward
            if rng.random() * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        for unit, coef in coefficients:
            updated = probs[unit] + step * coef
            probs[unit] = (
                round(updated)
                if abs(updated - round(updated)) < ROUNDING_ERROR
                else updated
            )
        undecided.extend(unit for unit in (middle, large) if 0 < probs[unit] < 1)
        if 0 < probs[small] < 1:
            undecided.appendleft(small)
    return probs


def land(probabilities: list[float], sizes: list[int]) -> list[float]:
    """Run the landing phase: round undecided units to minimize the error in total size, then in unit count."""
    probs = np.array(probabilities, float)
    undecided = np.flatnonzero((probs > 0) & (probs < 1))

    def compute_imbalance(outcome: tuple[int, ...]) -> tuple[float, float]:
        return abs((outcome - probs[undecided]) @ np.take(sizes, undecided)), abs(
            (outcome - probs[undecided]).sum()
        )

    probs[undecided] = min(
        product((0, 1), repeat=len(undecided)), key=compute_imbalance
    )
    return probs.tolist()


def _run_flight_phase_by_cell(units_df: DataFrame, seed: str) -> DataFrame:
    def sample_cell(cell: pa.Table) -> Columns:
        cell = cell.sort_by([("size", "ascending"), ("id", "ascending")])
        sizes = cell["size"].to_pylist()
        probabilities = run_flight_phase(
            cell["probability"].to_pylist(), sizes, Random(f"{seed} {cell['id'][0]}")
        )
        if cell["cells"][0].as_py() == 1:
            probabilities = land(probabilities, sizes)
        return {
            **dict(zip(cell.column_names, cell.columns)),
            "probability": probabilities,
        }

    bucketed_df = units_df.withColumns(
        exprs(cell=f"pmod(xxhash64(id, '{seed}'), cells)")
    )
    ddl = "id bigint, stratum string, size bigint, probability double, cells bigint"
    return map_groups(bucketed_df, ["stratum", "cell"], sample_cell, ddl)


def balanced_sample(
    units_df: DataFrame, seed: int = 0, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Draw a stratified balanced sample and return the `id` of each sampled unit.

    `units_df` must be materialized and have a unique `id`, a string `stratum`, `size` and `probability`.

    In each stratum, including the null stratum, the total sampled size differs from its expectation by at most
    half a unit's size, and the sampled count by less than two. Inclusion probabilities are exact except for
    the landing phase of the last two units.
    """
    if cell_size < 4:
        raise ValueError(
            "a cell must hold at least four units for the levels to shrink"
        )
    with Workspace() as workspace:
        keyed_df = units_df.select(
            "id",
            "stratum",
            "size",
            "probability",
            *aliased_columns(key="struct(stratum)"),
        )
        strata_df = workspace.store(
            keyed_df.groupBy("key").agg(
                *aliased_columns(cells=f"ceil(count(*) / {cell_size})")
            )
        )
        undecided_df, sampled_dfs = keyed_df.join(strata_df, "key").drop("key"), []
        for level in count():
            updated_df = workspace.store(
                _run_flight_phase_by_cell(undecided_df, f"{seed:d}.{level}")
            )
            sampled_dfs.append(updated_df.filter("probability = 1").select("id"))
            next_cell_count = exprs(cells=f"ceil(2 * cells / {cell_size})")
            undecided_df = updated_df.filter(
                "probability > 0 AND probability < 1"
            ).withColumns(next_cell_count)
            if undecided_df.isEmpty():
                return stored(union_all(sampled_dfs))
