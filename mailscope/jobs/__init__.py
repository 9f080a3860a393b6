"""Batch jobs that read and write files.

Each job writes to named subdirectories of an output directory and never overwrites existing ones.
"""
