"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Market data can be restated years later, so no watermark is safe and Spark's state store would grow without bound.
State is kept in the stored tables instead. Each micro-batch is merged into the affected keys using an
order-independent rule, such as keeping the earliest load. Merges are idempotent, so with Spark's offset log a job can
stop at any point and resume without losing or duplicating rows. Tables with one row per asset are change logs, to
which a batch writes only the changed rows.
"""
