"""Test helpers and slow but simple single-machine reference implementations."""
