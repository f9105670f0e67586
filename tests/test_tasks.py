"""Test the batch size limits that bound memory usage in Python tasks."""

from orderledger.tasks import iter_batches


def test_batches_are_bounded_by_rows_and_by_bytes():
    assert [len(batch) for batch in iter_batches((n, None) for n in range(25_000))] == [
        10_000,
        10_000,
        5_000,
    ]
    one_mib_string = "x" * 2**20
    for row in (
        (1, one_mib_string),
        (one_mib_string.encode(),),
        ([None, ("cell", one_mib_string)],),
    ):
        assert [len(batch) for batch in iter_batches([row] * 9)] == [4, 4, 1]
