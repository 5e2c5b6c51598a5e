"""A nonlinear map of a whole model, on which near neighbours stay close and subjects are islands.

Points start at their principal components. Each is then pulled towards its nearest neighbours
and pushed away from random other points, as in Tang et al. (2016), "Visualizing Large-scale and
High-dimensional Data". A task moves one region of similar tokens many times over, against fixed
copies of their neighbours elsewhere and of its share of all points, which are dealt out anew for
every sweep; between sweeps the regions exchange positions. The map starts small, where neighbours
find each other quickly, and is stretched between sweeps until there is room for every point.
Regions and draws follow from the model and the seed alone, never from the cluster.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailvec.functions.hashing import hash_randint
from trailvec.operators.index import VectorIndex, build_index, search_index
from trailvec.operators.linear import (
    DEFAULT_COMPONENTS,
    project_onto_principal_components,
    reduce_model,
)
from trailvec.operators.ranking import number_rows
from trailvec.rules import NUM_NEIGHBOURS
from trailvec.sources.scratch import IterationCheckpointer, materialize

CELLS_PER_REGION = 24

# Points within the unit ball that are lifted this high have angles in proportion to distances.
LIFT = 20.0

GRAPH_RECALL = 0.95
DEFAULT_EPOCHS = 12
STEPS_PER_EPOCH = 25
EPOCHS_PER_CHECKPOINT = 6
INITIAL_SCALE = 10
POINTS_AT_INITIAL_SCALE = 1_000
NEGATIVE_SAMPLES = 5
MAX_FORCE = 4.0


def compute_neighbour_layout(
    model: DataFrame,
    n: int = NUM_NEIGHBOURS,
    sweeps: int = DEFAULT_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Every `token` of one model, with its `rank`, at a point `x`, `y`. Nearness is by cosine."""
    rows = model.select("token", "rank", "vector")
    return _optimize_layout(
        rows, project_onto_principal_components(rows, 2), n, sweeps, seed
    )


def compute_component_layout(
    model: DataFrame,
    components: int = DEFAULT_COMPONENTS,
    n: int = NUM_NEIGHBOURS,
    sweeps: int = DEFAULT_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """As `neighbour_map`, but by Euclidean distance along the model's main axes.

    `kept_variance` is those axes' share of the variance, or null if all directions are equal.
    """
    reduced, kept = reduce_model(model.select("token", "rank", "vector"), components)
    reduced = materialize(reduced.withColumn("coords", _round_coords("coords")))
    lifted = reduced.select("token", F.array_append("coords", LIFT).alias("vector"))
    placed = _optimize_layout(lifted, reduced, n, sweeps, seed)
    return placed.withColumn("kept_variance", F.lit(kept).cast("double"))


def _round_coords(coords: str) -> Column:
    """Coordinates without their last digits, which depend on the order of a distributed sum."""
    return F.transform(coords, lambda x: F.rint(x * 2**20) / 2**20)


def _optimize_layout(
    model: DataFrame, starts: DataFrame, n: int, sweeps: int, seed: int
) -> DataFrame:
    size = max(1, model.count())
    index = build_index(model, seed)
    regions = max(2, math.ceil(len(index.centres) / CELLS_PER_REGION))
    points = materialize(_initialize_points(starts, index, math.ceil(size / regions)))
    links = materialize(
        search_index(
            index, index.entries.drop("cell"), ["token"], n, None, GRAPH_RECALL
        )
        .join(points, "token")
        .selectExpr("region AS task", "token", "neighbour")
    )
    linking = links.groupBy(F.expr("neighbour AS token")).agg(
        F.expr("collect_set(task) AS tasks")
    )
    tasks = F.expr("array_union(array(region), coalesce(tasks, array()))")
    state = points.join(linking, "token", "left").withColumn("tasks", tasks)
    stretch = max(1, size / POINTS_AT_INITIAL_SCALE) ** (1 / (2 * sweeps))
    checkpoints = IterationCheckpointer()
    for sweep in range(sweeps):
        if sweep and sweep % EPOCHS_PER_CHECKPOINT == 0:
            state = checkpoints.advance(state)
        rates = 1 - (sweep + np.arange(STEPS_PER_EPOCH) / STEPS_PER_EPOCH) / sweeps
        state = _run_epoch(state, links, regions, stretch, rates, [seed, sweep])
    return state.select("token", "rank", "x", "y")


def _initialize_points(
    starts: DataFrame, index: VectorIndex, region_rows: int
) -> DataFrame:
    """Tokens at their first two `coords`, in equal regions that keep index cells together."""
    in_cells = starts.join(index.entries.select("token", "cell"), "token", "left")
    numbered = number_rows(in_cells, [], ["cell", "token"], "place")
    return numbered.withColumn("coords", _round_coords("coords")).selectExpr(
        "token",
        "rank",
        f"int((place - 1) DIV {region_rows}) AS region",
        f"coalesce(get(coords, 0), 0) * {INITIAL_SCALE} AS x",
        f"coalesce(get(coords, 1), 0) * {INITIAL_SCALE} AS y",
    )


def _run_epoch(
    state: DataFrame,
    links: DataFrame,
    regions: int,
    stretch: float,
    rates: np.ndarray,
    seed: list[int],
) -> DataFrame:
    """Show every point to the `tasks` that need it and to one that it repels, and move regions."""

    def move(points: pa.Table, edges: pa.Table) -> pa.Table:
        # Draws and sums follow the tokens' order. Sorting row numbers spares a copy of both tables.
        order = pc.sort_indices(points["token"]).to_numpy().astype(np.int64)
        random = np.random.default_rng([*seed, points["task"][0].as_py()])
        own, repelling = (
            order[pc.equal(points[role], points["task"]).to_numpy()[order]]
            for role in ("region", "repels")
        )
        tails, heads = _get_edge_indices(edges, points["token"], order)
        at = stretch * (points["x"].to_numpy() + 1j * points["y"].to_numpy())
        for rate in rates:
            others = random.choice(
                repelling if len(repelling) else own, (len(own), NEGATIVE_SAMPLES)
            )
            local = random.random(others.shape) < 1 / regions
            others[local] = random.choice(own, local.sum())
            at[own] += rate * (
                _pull(at, tails, heads)[own]
                + _compute_repulsion(at[own, None] - at[others])
            )
        moved = points.take(own).drop_columns(["x", "y", "task", "repels"])
        return moved.append_column("x", [at[own].real]).append_column(
            "y", [at[own].imag]
        )

    shown, linked = (
        side.repartitionById(regions, "task").groupBy("task")
        for side in (_replicate_to_tasks(state, regions, seed), links)
    )
    return shown.cogroup(linked).applyInArrow(move, state.schema.toNullable())


def _replicate_to_tasks(state: DataFrame, regions: int, seed: list[int]) -> DataFrame:
    """A row for every point and `task` that sees it.

    Only a point's own region gets its list of `tasks`. On every copy, the lists would grow with
    the square of the number of regions that link to the point.
    """
    return (
        state.withColumn(
            "repels", hash_randint(regions, f"repel {seed}", "token").cast("int")
        )
        .selectExpr("*", "explode(array_union(tasks, array(repels))) AS task")
        .withColumn("tasks", F.expr("if(task = region, tasks, array())"))
    )


def _get_edge_indices(
    edges: pa.Table, tokens: pa.ChunkedArray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where each link's `token` and `neighbour` stand in `tokens`, in the neighbours' `order`."""
    tails, heads = (
        pc.index_in(edges[end], tokens).to_numpy() for end in ("token", "neighbour")
    )
    by_head = np.argsort(np.argsort(order)[heads], kind="stable")
    return tails[by_head], heads[by_head]


def _pull(at: np.ndarray, tails: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Each point's mean attraction to its neighbours. Points are complex numbers."""
    offsets = at[heads] - at[tails]
    total = np.zeros_like(at)
    np.add.at(total, tails, 2 * offsets / (1 + np.abs(offsets) ** 2))
    return total / np.maximum(1, np.bincount(tails, minlength=len(at)))


def _compute_repulsion(offsets: np.ndarray) -> np.ndarray:
    """Each point's repulsion from the others that it is offset against."""
    apart = np.abs(offsets)
    force = np.minimum(MAX_FORCE, 2 * apart / ((1e-3 + apart**2) * (1 + apart**2)))
    return (offsets * force / np.maximum(apart, 1e-12)).sum(axis=1)
