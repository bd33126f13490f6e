"""Tables updated incrementally by Structured Streaming as files arrive.

Backfills can arrive years after their event time, so these streams have no watermark and never drop
late data. Results do not depend on arrival order, batch boundaries or restarts.
"""
