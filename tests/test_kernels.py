"""Property tests that the per-partition kernels are correct for any Arrow batch size."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stowline.operators import kernels
from tests.support.expectations import components

small_ints = st.integers(0, 12)
batch_sizes = st.integers(1, 9)
property_test_settings = settings(deadline=None, database=None)


def run(kernel, columns, rows, batch_size):
    table = pa.Table.from_pylist([dict(zip(columns.split(), row)) for row in rows])
    return [
        row
        for batch in kernel(table.to_batches(batch_size))
        for row in batch.to_pylist()
    ]


@property_test_settings
@given(st.lists(st.tuples(small_ints, small_ints), min_size=1), batch_sizes)
def test_connected_components_match_graph_search(edges, batch_size):
    labels = run(kernels.label_components, "a b", edges, batch_size)
    nodes = {node for edge in edges for node in edge}
    assert {row["node"]: row["parent"] for row in labels} == components(nodes, edges)


@property_test_settings
@given(
    st.lists(st.tuples(st.integers(0, 2), small_ints), min_size=1),
    st.integers(0, 30),
    batch_sizes,
)
def test_ledger_balance_is_conserved_and_never_negative(
    steps, opening_balance, batch_size
):
    entries = [
        (i == 0, opening_balance, role, item, item, False)
        for i, (role, item) in enumerate(steps)
    ]
    columns = "starts_slice opening role item amount held"
    held_items = set()
    for entry in run(kernels.settle_entries, columns, entries, batch_size):
        if entry["verdict"] in (kernels.GRANTED, kernels.REFUNDED):
            assert (entry["item"] in held_items) == (
                entry["verdict"] == kernels.REFUNDED
            )
            held_items ^= {entry["item"]}
        assert 0 <= entry["balance"] == opening_balance - sum(held_items)


@property_test_settings
@given(st.lists(st.tuples(small_ints), min_size=1), batch_sizes)
def test_deduplicates_requests_within_each_batch(requests, batch_size):
    batches = [
        requests[start : start + batch_size]
        for start in range(0, len(requests), batch_size)
    ]
    expected = [{"seq": seq} for batch in batches for (seq,) in sorted(set(batch))]
    assert run(kernels.thin_repeats, "seq", requests, batch_size) == expected
