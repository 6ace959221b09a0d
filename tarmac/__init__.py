"""tarmac: flight-delay analytics on Spark.

Validate and label on-time performance records, report delay rates, keep a
deduplicated and corrected flight table current (in batch or as a stream),
rebalance and split training data reproducibly, train and tune MLlib delay
classifiers, and evaluate scored flights with exact, distributed ROC and
precision-recall curves and decision thresholds.
"""

__version__ = "0.1.0"
