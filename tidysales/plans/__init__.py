"""The jobs: cleaning, reports, audits, feed ingestion and merging."""
