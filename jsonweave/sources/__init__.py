"""Landing tables, the distributed fetch and committed tables."""
