"""Batch jobs that load, repair and extend the lake."""
