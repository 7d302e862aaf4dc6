"""Run parametrized test cases concurrently, since query planning dominates runtime on small tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

THREADS = 6


@contextmanager
def started_cases(
    request: pytest.FixtureRequest, test: Callable, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Submit `check` with the parameters of each selected case of `test` and yield the futures keyed by node ID."""
    cases = [item for item in request.session.items if item.function is test]
    pool = ThreadPoolExecutor(THREADS)
    try:
        yield {
            case.nodeid: pool.submit(check, **case.callspec.params) for case in cases
        }
    finally:
        pool.shutdown(cancel_futures=True)
