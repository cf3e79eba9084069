"""Column expressions: decoding, money, calendar and document helpers.

Everything here builds Catalyst expressions from built-in functions, so the
work stays inside whole-stage code generation.
"""
