"""Batch jobs.

Each job takes a SparkSession and the input data directory, and returns its result as a DataFrame. Jobs that
write output also take ``output_dir`` (see :func:`newsloom.runtime.resolve_output_dir` for its default), and
jobs that fit models or generate recommendations take :class:`newsloom.plans.settings.Settings`.
"""
