"""Readers and writers: dump files, Parquet tables, exports and the graph store."""
