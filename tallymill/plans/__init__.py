"""Batch jobs and reports that compose sources, operators and outputs."""
