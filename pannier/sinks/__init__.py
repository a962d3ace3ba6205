"""Table sinks. Every write is atomic and idempotent."""
