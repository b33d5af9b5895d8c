"""sparkwise: a supervised-learning workflow on Spark DataFrames.

Load, clean, profile, encode, scale and split tables; shape hourly series and
image tables into features; fit, tune and evaluate models as distributed jobs.
Every public function takes and returns DataFrames (or small fitted state).
"""

__version__ = "0.1.0"
