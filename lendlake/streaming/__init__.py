"""Structured Streaming jobs that process the feeds and newly inserted loans.

Rows can arrive late or more than once and must be processed exactly once, so no job uses a
watermark. Redelivered rows are deduplicated by ID in the state store. All other state is kept in
the output tables, which each micro-batch updates with the same skew-safe operators as the batch
jobs. Each micro-batch writes under its own batch name, so replays after a restart are idempotent.
"""

from lendlake.streaming.runner import Pacing

__all__ = ["Pacing"]
