"""Batch jobs that read inputs, apply operators and write outputs. They can be restarted at any point."""
