"""Rating analytics on Spark.

Loads a rating history and an item catalog, makes reproducible hold-out splits,
profiles ratings, fits a regularized bias model with time and popularity terms,
scores hold-out data, breaks the errors down and factorizes what is left, all as
DataFrame plans. Landed rating and catalog files are validated, deduplicated and
merged in batch or as a stream.
"""

__version__ = "0.1.0"
