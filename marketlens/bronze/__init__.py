"""Bronze layer: ingest raw source data unchanged and audit what was loaded."""
