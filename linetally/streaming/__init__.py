"""Streaming jobs over landing folders that keep results current as files arrive."""

from linetally.streaming.changelog import changelog_writer, current_rows
from linetally.streaming.jobs import landing_stream

__all__ = ["changelog_writer", "current_rows", "landing_stream"]
