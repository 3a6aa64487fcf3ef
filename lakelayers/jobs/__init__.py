"""Batch jobs that read stored data, apply the plans and write the results. All are safe to rerun."""
