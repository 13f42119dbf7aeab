"""End-to-end jobs that connect operators to their source and target tables. All jobs are safe to rerun."""
