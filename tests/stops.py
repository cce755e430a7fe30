"""Fault injection to simulate a node failure at a given job step."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

_INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(owner: object, step: str) -> Iterator[None]:
    """Patch ``step`` on ``owner`` to raise, and assert that the block fails with the injected error."""
    with mock.patch.object(
        owner, step, side_effect=RuntimeError(_INJECTED_FAILURE_MESSAGE)
    ), pytest.raises(Exception, match=_INJECTED_FAILURE_MESSAGE):
        yield
