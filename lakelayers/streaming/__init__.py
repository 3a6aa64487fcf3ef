"""Structured Streaming jobs that update warehouse tables as files land.

Data can arrive months late, so no job uses an event-time watermark or drops late rows. Spark replays a micro-batch
after a failure, so every job is idempotent.
"""
