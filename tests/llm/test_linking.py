"""Tests that a large node is partitioned into small cells without dropping or duplicating candidate pairs."""

from collections import Counter, defaultdict
from itertools import product

from tabwright.llm.linking import partition_into_cells
from tabwright.session import create_small_df


def test_generates_each_probe_target_pair_once_with_bounded_cell_size(spark):
    schema = (
        "node long, doc_id long, is_outsider boolean, node_size long, n_outsiders long"
    )
    members_df = create_small_df(
        spark, [(7, doc_id, doc_id < 200, 600, 200) for doc_id in range(600)], schema
    )

    rows_by_cell = defaultdict(list)
    pair_counts = Counter()
    for row in partition_into_cells(members_df, block_rows=20).collect():
        rows_by_cell[row.cell].append(row)
    for rows in rows_by_cell.values():
        pair_counts.update(
            (a.doc_id, b.doc_id)
            for a, b in product(rows, rows)
            if a.is_probe and b.is_target
        )

    assert pair_counts == Counter(product(range(200), range(600)))
    assert max(map(len, rows_by_cell.values())) <= 80
