"""Fault injection helpers that simulate a job crashing at a chosen point."""

from contextlib import contextmanager
from itertools import count

import pytest

from tagflow.sources.folders import ManagedFolder


@contextmanager
def stopped_at(owner, method):
    """Patch the method to raise, and assert that the enclosed job fails with that error."""

    def fail(*args, **kwargs):
        raise InterruptedError("made-up stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up stop"
    ):
        patch.setattr(owner, method, fail)
        yield


@contextmanager
def stopped_after_writes(writes=1):
    """Raise after `writes` data writes across all tables, and assert the enclosed job fails."""
    original_publish = ManagedFolder.publish
    write_counter = count(1)

    def publish_then_fail(folder, target):
        original_publish(folder, target)
        if not target.name.endswith(".json") and next(write_counter) == writes:
            raise InterruptedError("made-up stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up stop"
    ):
        patch.setattr(ManagedFolder, "publish", publish_then_fail)
        yield
