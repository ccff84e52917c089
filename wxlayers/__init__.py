"""wxlayers: a Spark-native bronze / silver / gold pipeline for daily weather-station readings.

Raw CSV uploads land in bronze with file-level lineage; silver merges every
upload into one de-duplicated, gap-free, range-checked and interpolated daily
series per station; gold derives lag, rolling-mean and next-day-target
features for forecasting.  Every layer is checked against a data-quality
contract before it is published.

All transformations are lazy ``DataFrame -> DataFrame`` functions built from
Spark SQL expressions, windows, aggregates and joins; only readers, gates and
writers run Spark jobs.
"""

__version__ = "0.1.0"
