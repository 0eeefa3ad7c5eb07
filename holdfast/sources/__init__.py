"""Readers and writers: typed tables, raw store dumps, dated zones and sinks."""
