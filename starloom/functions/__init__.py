"""Column expressions: cleansing rules, data quality predicates and report measures.

Each function takes columns or column names and returns an expression composed of Spark built-ins, so
it works on any batch or streaming DataFrame and benefits from code generation.
"""
