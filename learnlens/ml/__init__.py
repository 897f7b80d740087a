"""Feature building, model fitting, tuning and evaluation on ``pyspark.ml``."""
