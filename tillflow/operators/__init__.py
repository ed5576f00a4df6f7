"""DataFrame transformations and batch jobs."""
