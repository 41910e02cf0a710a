"""Dataset-agnostic DataFrame transformations.

Each assumes that keys may be heavily skewed, and never shuffles all rows of a hot key into a
single task.
"""
