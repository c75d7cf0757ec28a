"""Event-time watermarks, partition-commit decisions and the committing sink."""
