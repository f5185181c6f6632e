"""Change point detection for level shifts, using PELT (Killick, Fearnhead and Eckley, JASA 2012).

``LevelShifts`` is a UDTF that expects each partition of its input to contain complete series::

    spark.udtf.register("level_shifts", LevelShifts)
    spark.sql("SELECT * FROM level_shifts(TABLE(readings) PARTITION BY (series), 729, 28, 3)")

It is much faster with a few hundred series per partition, as the search is vectorized across them.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from math import log

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql import functions as F

# Limits the batch size so that one iteration compares at most this many (start, end) pairs.
BATCH_CELLS = 1 << 22


def find_change_points(
    values: np.ndarray, min_length: int, penalty: float
) -> list[int]:
    """Return the change points (segment starts after 0) that minimize penalized squared error."""
    return find_change_points_batch([values], min_length, [penalty])[0]


def find_change_points_batch(
    series: list[np.ndarray], min_length: int, penalties: list[float]
) -> list[list[int]]:
    """Run ``find_change_points`` on multiple series of any length, each with its own penalty.

    The optimal segmentation up to a position depends only on positions at least ``min_length``
    earlier, so a block of that many positions is solved at once. Candidate starts are also
    evaluated per block, using a lower bound on their costs. A block is skipped while its bound
    exceeds the cost of a known segmentation. If it is worse than starting a new segment, it can
    never become optimal and is pruned. Both rules preserve the optimal result.
    """
    sizes = np.array([len(values) for values in series])
    offsets = np.arange(min_length)
    shape = len(series), sizes.max() // min_length + 1, min_length
    prefix_sums = np.zeros(shape)
    best_cost = np.zeros(shape)
    last_start = np.zeros(shape, int)
    # The total sum of squares is constant, so a segment's cost reduces to -sum**2 / length.
    for row, values in zip(prefix_sums.reshape(len(series), -1), series):
        row[1 : len(values) + 1] = (
            np.cumsum(values - values.mean()) if np.ptp(values) else 0
        )
    min_sum = prefix_sums.min(axis=2, keepdims=True)
    max_sum = prefix_sums.max(axis=2, keepdims=True)
    block_min_cost = np.zeros(min_sum.shape)
    active = np.zeros(shape[:2], bool)

    for end_block in range(1, shape[1]):
        ends = end_block * min_length + offsets
        end_sums = prefix_sums[:, end_block]
        unsplit_cost = -(end_sums**2) / ends
        prev_start = last_start[:, end_block - 1, -1:]
        prev_idx = np.arange(len(series))[:, None], *np.divmod(prev_start, min_length)
        upper_bound = best_cost[prev_idx] - (end_sums - prefix_sums[prev_idx]) ** 2 / (
            ends - prev_start
        )

        active[sizes < ends[0]] = False
        series_idx, block_idx = active_idx = np.nonzero(active)
        max_abs_sum = np.maximum(
            end_sums[series_idx] - min_sum[active_idx],
            max_sum[active_idx] - end_sums[series_idx],
        )
        shortest_length = np.maximum(
            ends + 1 - (block_idx[:, None] + 1) * min_length, min_length
        )
        lower_bound = block_min_cost[active_idx] - max_abs_sum**2 / shortest_length
        is_candidate = (
            lower_bound <= np.minimum(unsplit_cost, upper_bound)[series_idx]
        ).any(axis=1)

        costs, starts = _find_best_starts(
            prefix_sums,
            best_cost,
            series_idx[is_candidate],
            block_idx[is_candidate],
            end_block,
        )
        min_cost, last_start[:, end_block] = _select_min_cost(
            unsplit_cost, series_idx[is_candidate], costs, starts
        )
        best_cost[:, end_block] = min_cost + np.array(penalties)[:, None]
        # Keep the previous block: its lower bound excludes starts that are still too close.
        active[active_idx] = (
            lower_bound[:, 0] <= best_cost[series_idx, end_block, 0]
        ) | (block_idx == end_block - 1)
        active[:, end_block], block_min_cost[:, end_block, 0] = True, best_cost[
            :, end_block
        ].min(axis=1)
    return [
        _backtrack_change_points(starts.ravel(), size)
        for starts, size in zip(last_start, sizes)
    ]


def _find_best_starts(
    prefix_sums: np.ndarray,
    best_cost: np.ndarray,
    series_idx: np.ndarray,
    block_idx: np.ndarray,
    end_block: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum cost and its start for each (series, block) and end in ``end_block``."""
    min_length = prefix_sums.shape[2]
    offsets = np.arange(min_length, dtype=float)
    lengths = (
        (end_block - block_idx[:, None, None]) * min_length + offsets[:, None] - offsets
    )
    costs = (
        prefix_sums[series_idx, end_block, :, None]
        - prefix_sums[series_idx, block_idx, None, :]
    )
    costs *= costs
    costs /= lengths
    np.subtract(best_cost[series_idx, block_idx, None, :], costs, out=costs)
    costs[lengths < min_length] = np.inf
    best_offset = costs.argmin(axis=2)
    min_cost = np.take_along_axis(costs, best_offset[:, :, None], axis=2)[:, :, 0]
    return min_cost, block_idx[:, None] * min_length + best_offset


def _select_min_cost(
    unsplit_cost: np.ndarray,
    series_idx: np.ndarray,
    costs: np.ndarray,
    starts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum cost per series and end, and its earliest start (0 if unsplit)."""
    flat_idx = np.arange(unsplit_cost.size).reshape(unsplit_cost.shape)[series_idx]
    min_cost = unsplit_cost.flatten()
    np.minimum.at(min_cost, flat_idx.ravel(), costs.ravel())
    best_start = np.where(min_cost < unsplit_cost.ravel(), sys.maxsize, 0)
    is_min = costs == min_cost[flat_idx]
    np.minimum.at(best_start, flat_idx[is_min], starts[is_min])
    return min_cost.reshape(unsplit_cost.shape), best_start.reshape(unsplit_cost.shape)


def _backtrack_change_points(last_start: np.ndarray, size: int) -> list[int]:
    boundaries = [size]
    while start := int(last_start[boundaries[-1]]):
        boundaries.append(start)
    return boundaries[:0:-1]


@F.udtf(
    returnType="series bigint, first_step int, n_steps int, cost double, "
    "shifts array<int>, means array<double>",
    useArrow=False,
)
class LevelShifts:
    """Optimally segment each series, given unordered rows of ``series``, ``step`` and ``value``.

    A series runs from its first step to ``last_step``, with missing steps filled with 0. Segments
    have at least ``min_length`` steps. ``cost`` is the squared error around the segment ``means``,
    plus a penalty of ``strictness * variance * log(length)`` for each of the ``shifts``.

    ``step`` and ``value`` may also be equal-length arrays, which avoids a Python call per step.
    Each task buffers the rows of one partition, plus one value per step for the current batch.
    """

    def __init__(self) -> None:
        self.readings: dict[int, dict[int, float]] = defaultdict(dict)

    def eval(
        self, row: Row, last_step: int, min_length: int, strictness: float
    ) -> None:
        self.settings = last_step, min_length, float(strictness)
        series_id = row["series"]
        steps = row["step"]
        values = row["value"]
        readings = (
            zip(steps, values, strict=True)
            if isinstance(steps, list)
            else [(steps, values)]
        )
        for step, value in readings:
            if step <= last_step:
                values_by_step = self.readings[series_id]
                values_by_step[step] = values_by_step.get(step, 0) + value

    def terminate(self) -> Iterator[tuple]:
        if not self.readings:
            return
        last_step, min_length, _ = self.settings
        pending = sorted(
            self.readings,
            key=lambda series_id: min(self.readings[series_id]),
            reverse=True,
        )
        while pending:
            max_steps = last_step - min(self.readings[pending[-1]]) + 1
            batch_size = min(
                max(BATCH_CELLS // (max_steps * min_length), 1), len(pending)
            )
            yield from self._splits([pending.pop() for _ in range(batch_size)])

    def _splits(self, series_ids: list[int]) -> Iterator[tuple]:
        (last_step, min_length, strictness), dense_series = self.settings, []
        for values_by_step in map(self.readings.pop, series_ids):
            steps = np.array(list(values_by_step))
            dense_series.append(np.zeros(last_step - steps.min() + 1))
            dense_series[-1][steps - last_step - 1] = list(values_by_step.values())

        penalties = [
            strictness * values.var() * log(len(values)) for values in dense_series
        ]
        results = find_change_points_batch(dense_series, min_length, penalties)
        for series_id, values, penalty, change_points in zip(
            series_ids, dense_series, penalties, results
        ):
            first_step, segments = last_step - len(values) + 1, np.split(
                values, change_points
            )
            cost = sum(
                len(segment) * segment.var() for segment in segments
            ) + penalty * len(change_points)
            shifts = [first_step + idx for idx in change_points]
            means = [float(s.mean()) for s in segments]
            yield series_id, first_step, len(values), float(cost), shifts, means


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
