"""panelkit: Spark jobs for monthly customer x product ownership panels.

The library cleans a bank's monthly customer panel, turns ownership snapshots
into adoption and drop events, analyses adoption, builds point-in-time
features and recommends products with a non-negative factor model. Every
operator is a plain function from DataFrame to DataFrame built on Spark SQL
and MLlib, so it composes with ``DataFrame.transform`` and runs unchanged on
a cluster.
"""

__version__ = "0.1.0"
