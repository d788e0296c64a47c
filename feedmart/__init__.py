"""feedmart: polled JSON API data turned into typed warehouse tables and team reports on Spark.

Landed API responses are parsed once into Spark's Variant type, flattened into typed tables,
checked against declared schemas, loaded as snapshot or history tables (batch or Structured
Streaming) and summarised by reports.  Everything is a DataFrame transformation planned by
Catalyst; no row-at-a-time Python runs in the hot path.
"""

from feedmart.session import configure, scratch_dir
from feedmart.tables import read_table

__all__ = ["configure", "scratch_dir", "read_table"]
