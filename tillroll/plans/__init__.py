"""Batch jobs that read a source, compute the reports and write the output tables."""
