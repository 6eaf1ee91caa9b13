"""Re-export the shared helpers that limit Python worker memory, for the corpus operators."""

from tagflow.functions.worker_memory import (
    BATCH_BYTES,
    BATCH_SETTING,
    limit_batches,
    then_release,
)

__all__ = ["BATCH_BYTES", "BATCH_SETTING", "limit_batches", "then_release"]
