"""Run the queries of a parametrized test concurrently, since a single query uses only a few cores."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def started_ahead(
    request: pytest.FixtureRequest, run: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit `run(name)` for each `name` parameter of the requesting module's selected tests; yield futures by name."""
    selected = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    names = dict.fromkeys(
        item.callspec.params["name"]
        for item in selected
        if "name" in item.callspec.params
    )
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(run, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)
