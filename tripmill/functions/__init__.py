"""Column expressions for money, local time and trip attributes.

The most widely used expressions are written as SQL strings. Spark parses a string in a single JVM
call, whereas building the same expression from Column operators takes hundreds.
"""
