"""Named queries over a folder of tables, and the multi-output jobs."""
