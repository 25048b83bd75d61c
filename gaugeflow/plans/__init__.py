"""Batch jobs that read a lakehouse layer, apply operators and write the result."""
