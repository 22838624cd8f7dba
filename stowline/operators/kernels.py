"""Sequential kernels that cannot be expressed in SQL. Each runs in a task on bounded input.

Kernels consume and yield Arrow batches for ``mapInArrow``. The calling operators control
partitioning and do all joining, grouping and sorting in Spark.
"""

import sys
from collections.abc import Iterator
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Ledger entry roles. Within the same seq, a refund sorts before the reading that reports it.
CLAIM, REFUND, READING, STOCK = 0, 1, 2, 3
# Ledger entry verdicts.
GRANTED = 0
NO_ROOM = 1
DUPLICATE = 2
REFUNDED = 3
NO_EFFECT = 4


def _iter_batch_rows(batch, *columns):
    return zip(
        *(batch[column].to_numpy(zero_copy_only=False).tolist() for column in columns)
    )


def settle_entries(batches):
    """Append ``verdict`` and ``balance`` to ledger entries sorted by account, slice and time."""
    balance, held_items = 0, set()
    for batch in batches:
        verdicts, balances = [], []
        rows = _iter_batch_rows(
            batch, "starts_slice", "opening", "role", "item", "amount", "held"
        )
        for starts_slice, opening_balance, role, item, amount, initially_held in rows:
            if starts_slice:
                balance, held_items = opening_balance, set()
            verdict = NO_EFFECT
            if role == CLAIM:
                if amount > balance:
                    verdict = NO_ROOM
                elif initially_held or item in held_items:
                    verdict = DUPLICATE
                else:
                    verdict = GRANTED
                    held_items.add(item)
                    balance -= amount
            elif role == REFUND and (initially_held or item in held_items):
                verdict = REFUNDED
                held_items.discard(item)
                balance += amount
            elif role == STOCK:
                held_items.add(item)
            verdicts.append(verdict)
            balances.append(balance)
        batch = batch.append_column("verdict", pa.array(verdicts, pa.int32()))
        yield batch.append_column("balance", pa.array(balances, pa.int64()))


def settle_column(entries: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Wrap ``settle_entries`` as a struct-to-struct UDF so that other columns stay in the JVM."""
    for batch in settle_entries(map(pa.RecordBatch.from_struct_array, entries)):
        yield batch.select(["verdict", "balance"]).to_struct_array()


def match_in_order(batches):
    """Greedily keep each edge whose ``left`` and ``right`` endpoints are both still unmatched."""
    matched_left, matched_right = set(), set()
    for batch in batches:
        keep_mask = []
        for left, right in _iter_batch_rows(batch, "left", "right"):
            keep_mask.append(left not in matched_left and right not in matched_right)
            if keep_mask[-1]:
                matched_left.add(left)
                matched_right.add(right)
        yield batch.filter(pa.array(keep_mask, pa.bool_()))


def fill_in_order(batches):
    """Pack items into bins first-fit, placing each in the first bin with enough ``room``.

    Rows with a ``size`` are items and must be in ascending size order; the other rows are bins.
    Each placed item is returned with its bin's ID, ``rank`` and remaining ``room``.
    """
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    items = table.filter(table["size"].is_valid())
    bins = table.filter(table["size"].is_null())
    sizes = items["size"].to_pylist()
    bin_indices = []
    remaining_capacities = []
    for bin_index, capacity in enumerate(bins["room"].to_pylist()):
        while len(bin_indices) < len(sizes) and sizes[len(bin_indices)] <= capacity:
            capacity -= sizes[len(bin_indices)]
            bin_indices.append(bin_index)
            remaining_capacities.append(capacity)
    assignments = bins.select(["bin_id", "rank"]).take(
        pa.array(bin_indices, pa.int64())
    )
    assignments = assignments.add_column(
        0, "item_id", items["item_id"][: len(bin_indices)]
    )
    yield from assignments.append_column(
        "room", pa.array(remaining_capacities, table["room"].type)
    ).to_batches()


def label_components(batches):
    """Map each node of the ``(a, b)`` edges to the minimum node ID in its connected component."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "parent": nodes[roots]})


def colour_in_order(batches):
    """Give each ``last`` element the lowest colour that leaves none of its sets monochromatic.

    Input rows are the other elements of those sets, sorted by the processing order of ``last`` and
    then by set. A ``colour`` of 0 means that the element is also coloured by this function.
    """
    input_columns = "last", "set_id", "element", "colour"
    rows = (row for batch in batches for row in _iter_batch_rows(batch, *input_columns))
    assigned = {}
    for last, constraints in groupby(rows, itemgetter(0)):
        sets = groupby(constraints, itemgetter(1))
        colour_sets = (
            {colour or assigned[element] for *_, element, colour in members}
            for _, members in sets
        )
        forbidden = {colours.pop() for colours in colour_sets if len(colours) == 1}
        assigned[last] = next(colour for colour in count(1) if colour not in forbidden)
    columns = {"element": list(assigned), "colour": list(assigned.values())}
    yield pa.record_batch(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )


def thin_repeats(batches):
    """Deduplicate rows by ``seq`` within each batch."""
    for batch in batches:
        _, first_indices = np.unique(batch["seq"].to_numpy(), return_index=True)
        yield batch.take(first_indices)
