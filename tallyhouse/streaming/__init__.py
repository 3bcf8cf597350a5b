"""Structured Streaming maintenance of the summaries (see ``summaries`` and ``jobs``)."""

from tallyhouse.streaming.summaries import file_stream, maintain_summary, merge_counts_and_first

__all__ = ["file_stream", "maintain_summary", "merge_counts_and_first"]
