"""rxmart: drug-price reporting marts built as Spark DataFrame jobs.

The package turns a dirty monthly drug-price feed into reporting tables
(quarterly history, latest-quarter snapshot, consolidated drug rows, price
series) and audits them. Every operator is a function of DataFrames that
returns a DataFrame; reading and writing happen at the edges
(``rxmart.sources``, ``rxmart.sources.warehouse``).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
