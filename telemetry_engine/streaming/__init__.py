"""Structured Streaming jobs: topic landing, continuous refine and live aggregates.

Every job takes a streaming DataFrame and output/checkpoint paths and returns
the started ``StreamingQuery`` objects; sinks are exactly-once (file sinks with
a commit log, or ``foreachBatch`` writes that overwrite a folder per batch id,
so a replayed batch replaces its own output).
"""
