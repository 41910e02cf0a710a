"""Fault injection helpers that simulate a job crashing between writes."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from martwright.sources.warehouse import Layer


def interrupt_before_write(table: str) -> AbstractContextManager[None]:
    """Inject a failure just before ``table`` is written and assert that the block raises it."""
    return _inject_write_failure(lambda name: name == table)


def expect_failure_after_writes(num_writes: int) -> AbstractContextManager[None]:
    """Allow ``num_writes`` writes, fail the next one and assert that the block raises."""
    write_counter = count()
    return _inject_write_failure(lambda name: next(write_counter) >= num_writes)


@contextmanager
def _inject_write_failure(is_due: Callable[[str], bool]) -> Iterator[None]:
    def wrap_write(write: Callable) -> Callable:
        def write_or_fail(layer: Layer, name: str, *args):
            if is_due(name):
                raise RuntimeError("stopped")
            return write(layer, name, *args)

        return write_or_fail

    patched_methods = {
        name: wrap_write(getattr(Layer, name)) for name in ("replace", "append")
    }
    with patch.multiple(Layer, **patched_methods), pytest.raises(
        RuntimeError, match="stopped"
    ):
        yield
