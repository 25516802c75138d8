"""Readers that turn landed feeds into raw-cell DataFrames."""

from .feeds import FEED_TABLES, RawFeeds, read_feed_tables

__all__ = ["FEED_TABLES", "RawFeeds", "read_feed_tables"]
