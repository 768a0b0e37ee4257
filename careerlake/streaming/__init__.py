"""Structured Streaming jobs that consume the crawl log and the change log.

Events can be duplicated or arrive many days late, and each must be counted exactly once. The jobs
therefore set no watermark, which would drop late rows, and their results do not depend on arrival
order or batching. Jobs that keep deduplication state for every event accept `forget_after`, which
trades this guarantee for bounded state.
"""
