"""End-to-end jobs: panels, wide-file reshapes, source joins, checks and reports."""
