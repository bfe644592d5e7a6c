"""parcelmark: market and property-sales analytics on Spark.

Audited ingest of daily stock bars, a company list and property sales;
panel time series (returns, moving averages, relative volume, robust
z-scores); sixteen data-quality checks with a stored run history; and
cross-source analyses such as whether a basket of real-estate stocks tracks
property prices. Everything is built from Spark DataFrame, SQL and Structured
Streaming operators.
"""

__version__ = "0.1.0"
