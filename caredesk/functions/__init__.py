"""Column expressions shared by all layers.

Each function takes SQL expression strings, usually column names, and returns a Column that uses
only built-in functions. None depends on the session time zone or ANSI mode.
"""
