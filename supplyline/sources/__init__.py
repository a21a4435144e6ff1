"""Table schemas and readers, object-store listings and file sinks."""
