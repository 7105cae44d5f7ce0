"""Fault injection helpers for testing the state left by an interrupted job or a failed task."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame


@contextmanager
def crashing(owner: object, method: str, on_call: int = 1) -> Iterator[None]:
    """Patch a method to raise instead of running on call number `on_call`, and assert that the error propagates."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) == on_call:
            raise OSError("simulated crash")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(owner, method, inject_failure)
        yield


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but make every task that reads them fail at the end of its first attempt."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss of a task")

    return df.mapInArrow(inject_failure, df.schema)
