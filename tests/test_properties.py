"""Property-based tests of invariants that must hold for arbitrary stock movements."""

from datetime import timedelta
from itertools import accumulate

from hypothesis import example, given, settings
from hypothesis import strategies as st

from stockflow.plans.load.state import (
    STORE_STATE,
    compute_net_changes,
    build_state_write,
)
from stockflow.sources.scratch import materialize
from stockflow.sources.store import TableStore
from tests.support.tables import parse_ts, collect_sorted

MOVEMENT = st.tuples(st.integers(-5, 5), st.integers(-3, 3))


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(MOVEMENT, max_size=6), min_size=1, max_size=3))
@example([[(0, 2)], [], [(5, 1)], [(3, 1)], [(-5, 1), (0, -2)]])
def test_incremental_updates_match_full_rebuild_for_any_batching(spark, batches):
    def step_to_ts(step):
        return parse_ts("01-01") + timedelta(days=20 * step)

    store = TableStore(spark)
    for batch_id, batch in enumerate(batches):
        rows = [(step_to_ts(step), units, 7 * units) for step, units in batch]
        batch_df = spark.createDataFrame(
            rows, "ts timestamp_ntz, units_delta long, volume_delta long"
        )
        store.commit(
            str(batch_id),
            build_state_write(store, materialize(compute_net_changes(batch_df))),
        )

    movements = [movement for batch in batches for movement in batch]
    steps = sorted({step for step, _ in movements})
    net_changes = [
        sum(units for movement_step, units in movements if movement_step == step)
        for step in steps
    ]
    assert collect_sorted(store.read(STORE_STATE)) == [
        (step_to_ts(step), net_change, 7 * net_change, balance, 7 * balance)
        for step, net_change, balance in zip(
            steps, net_changes, accumulate(net_changes)
        )
    ]
