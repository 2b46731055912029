"""Structured Streaming jobs.

Each job processes all available files in its input table, stops, and returns its output table.
Rerunning with the same ``output_dir`` resumes from the checkpoint without losing or duplicating rows.
"""
