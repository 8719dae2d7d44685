"""End-to-end jobs: reports, ingestion, incremental runs and upserts."""
