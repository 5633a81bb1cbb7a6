"""Analytics on the energy and education feeds, whose area, revision, population and oil data the warehouse lacks.

Window functions run only after the data is reduced to one row per year or cohort, which bounds partition size.
"""
