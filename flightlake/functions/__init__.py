"""Column expressions: typing of delivered text, time arithmetic, classes and measures."""
