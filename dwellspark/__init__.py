"""dwellspark: property-listing analytics on Apache Spark.

Turns stored crawls of a property-listing site (search result pages, detail
pages with an embedded JSON payload, the appended listing CSV and the listing
database table) into clean tables, reports and a gradient-boosted price model.
Every step is a DataFrame or MLlib operation, so the work is partitioned and
shuffled by Spark and grows with the cluster.
"""

from dwellspark.schema import LISTING_COLUMNS

__all__ = ["LISTING_COLUMNS"]
