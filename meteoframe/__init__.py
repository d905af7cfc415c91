"""meteoframe: Spark-native cleaning, feature derivation, time-ordered validation and model
diagnostics for irregularly sampled weather-station reports.

Everything is expressed with the DataFrame API, Spark SQL functions and MLlib, so Catalyst plans
the work and the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
