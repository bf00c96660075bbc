"""shelfwise: a retail analytics warehouse built on Spark DataFrames.

Raw order, product, store, employee, customer and inventory tables are turned
into a star schema (dimensions, facts, a calendar) and into analytical marts:
monthly sales, customer value tiers, RFM scores, product rankings per category
and days-of-supply inventory health. Customer history is kept as a Type 2
slowly changing dimension, outputs are reconciled against their sources, and
seeded raw tables of any size can be generated.

Every operator is a plain function from DataFrames to a DataFrame, so Catalyst
sees one declarative plan per job. I/O stays at the edges (``sources``) and
runnable jobs live in ``plans``.
"""

__all__ = ["__version__"]

__version__ = "0.2.0"
