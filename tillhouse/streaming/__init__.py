"""The warehouse's Structured Streaming jobs and the runner that starts them."""
