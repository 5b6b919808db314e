"""Sources: the item tables and the item topic."""

from synclane.sources.tables import scan_jdbc, scan_table
from synclane.sources.topic import LogSource, read_topic, read_topic_stream

__all__ = ["LogSource", "read_topic", "read_topic_stream", "scan_jdbc", "scan_table"]
