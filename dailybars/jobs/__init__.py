"""Batch jobs that read and maintain stored data."""
