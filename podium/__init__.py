"""podium: Spark jobs for competition results set against country economics.

The library reads athlete entries, a team-code lookup, country profiles and
name-fix rules, cleans and joins them, and produces ranked medal tallies,
cross-tabulations, shares, distributions, chi-square tests and regression
summaries. Every job is a plain function over DataFrames, so Catalyst plans
the scans, joins and aggregations and the work spreads over the cluster.

Layout:

* ``sources``   - typed readers for the input tables, CSV line parsing,
  tab-separated report writers and readers.
* ``functions`` - Column-level helpers: whitespace stripping, recodes,
  outcome labels, and probability distributions written as Spark
  expressions.
* ``operators`` - generic DataFrame operators: size-checked lookup joins,
  tallies, shares, contingency tests, line fits, histograms, densities.
* ``plans``     - the analyses themselves, composed from the operators.
* ``streaming`` - Structured Streaming versions of the ingest and the
  medal table.
* ``queries``   - one ``(spark, folder)`` entry point per analysis.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
