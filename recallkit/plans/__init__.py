"""Multi-step batch jobs: curation, marts, monthly ingest and the scheduled refresh."""
