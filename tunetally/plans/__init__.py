"""End-to-end batch jobs that read from input locations and write their results."""
