"""Fault injection helpers that simulate a process crash at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate abrupt job termination."""


@contextmanager
def stop_after(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Inject a crash after call number ``call`` to ``owner.name`` and assert the block raises it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == call:
            raise SimulatedCrash("stopped on purpose")
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, wrapper)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
