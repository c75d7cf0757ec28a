"""File-system helpers, catalog tables, and the field-bucketed and text sinks."""
