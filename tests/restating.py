"""Test spy that records which orders a restatement reconciles."""

from contextlib import contextmanager
from unittest.mock import patch


@contextmanager
def orders_given_to(module, function, position):
    """Yield a set that is populated on exit with the ids of all orders passed to ``function`` inside the block."""
    order_ids = set()
    with patch.object(module, function, wraps=getattr(module, function)) as spy:
        yield order_ids
    order_ids.update(
        row.order_id
        for call in spy.call_args_list
        for row in call.args[position].collect()
    )
