"""Generic DataFrame operators that are independent of the sales model.

Each is designed for skewed input, where a hot key or a heavily duplicated row accounts for a large
share of the data. Its docstring explains how it avoids processing all of those rows in one task.
"""
