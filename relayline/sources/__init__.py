"""Where messages come from: table folders, the landing folder as a stream, subscriptions."""

from relayline.sources.tables import read_table
from relayline.sources.landing import landing_stream, read_landing

__all__ = ["landing_stream", "read_landing", "read_table"]
