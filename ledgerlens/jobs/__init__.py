"""End-to-end jobs that read input sources and write their results to storage."""
