"""Structured Streaming: sources, sinks with checkpoint recovery, windowed and
stateful aggregates, stream joins and message pipelines."""
