"""Batch jobs that write the raw, core and curated layers. Each job is safe to rerun."""
