"""Data quality: raw and clean table profiling, row quarantine, and star schema audits."""
