"""Spark-native analytics for music-streaming events.

Ingests broker records of plays, page views and logins into a partitioned
Parquet lake, stages them a day at a time, builds a star schema with a type-2
user history, and answers dashboard and data-quality questions over it.
"""

from playmart.config import build_session, prepare

__all__ = ["build_session", "prepare"]
