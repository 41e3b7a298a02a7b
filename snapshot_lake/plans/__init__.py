"""Batch jobs that compose sources, operators and sinks and are safe to rerun."""
