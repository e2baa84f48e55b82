"""Incremental forms of the commit and head jobs (Structured Streaming)."""

from layergraph.streaming.staged import (
    StagedStream,
    commit_stream,
    head_snapshots_stream,
    heads_stream,
    read_changes,
    read_head_snapshots,
    read_heads,
)

__all__ = [
    "StagedStream",
    "commit_stream",
    "head_snapshots_stream",
    "heads_stream",
    "read_changes",
    "read_head_snapshots",
    "read_heads",
]
