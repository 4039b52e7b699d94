"""Readers and writers of feed data: raw tables, fetched responses and landed JSON snapshots."""

from feedmart.sources.tables import FeedTables

__all__ = ["FeedTables"]
