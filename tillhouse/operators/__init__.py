"""DataFrame transformations shared by the warehouse's batch and streaming jobs."""
