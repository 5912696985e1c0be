"""Readers of the survey's raw inputs: tables, layout programs, file listings, fixed-width
records and the wide files, plus the CSV sink."""
