"""End-to-end pipelines run by a scheduler: the initial load, the incremental update and the orphan report."""
