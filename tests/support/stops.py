"""Fault injection for simulating a node failure at a chosen point in a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


class InjectedError(Exception):
    """Raised to simulate a failure."""


@contextmanager
def stopped_at(
    owner: object, name: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Patch `owner.name` to raise if its positional arguments satisfy `when`, and expect that error from the block."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise InjectedError("stopped for the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(owner, name, inject_failure)
        yield
