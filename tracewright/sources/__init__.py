"""Data I/O: log schemas, CSV shards, stored tables and the shared scratch area."""
