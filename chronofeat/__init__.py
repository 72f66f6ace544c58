"""Point-in-time customer features, labels and propensity scoring on Spark.

The library turns a raw retail invoice log into leak-free training data:
it lays a grid of rolling cutoffs over the log, computes recency /
frequency / monetary and behavioural features for every customer at every
cutoff, labels each (customer, cutoff) with a forward-looking purchase
flag, joins features to arbitrary request times as of each timestamp, and
trains, evaluates and batch-scores a boosted-tree classifier.

Every operator is a function from DataFrame to DataFrame built from Spark's
own operators, so Catalyst plans and Spark executes the whole pipeline.
"""

from chronofeat.config import Windows, DEFAULT_WINDOWS

__all__ = ["Windows", "DEFAULT_WINDOWS"]
