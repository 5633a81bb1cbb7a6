"""Statistical models of energy and schooling.

Row-level data stays in Spark. Only aggregates and coefficients are collected to the driver, and their size
depends on the number of sources and years, not on the number of countries.
"""
