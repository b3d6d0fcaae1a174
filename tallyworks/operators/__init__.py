"""DataFrame transformations. For entry points that take paths, see `tallyworks.jobs`."""
