"""Sinks: the item topic, the keyed target table and database tables."""

from synclane.sinks.jdbc import Database, merge_into_jdbc
from synclane.sinks.topic import TopicSink, path_exists, publish

__all__ = ["Database", "TopicSink", "merge_into_jdbc", "path_exists", "publish"]
