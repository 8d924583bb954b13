"""voltframe: hourly energy time-series preparation, forecasting and reporting on Spark.

Every public function either transforms a DataFrame into another DataFrame
(operators, functions) or assembles such transforms into a job over a folder
of landed tables (plans, models, streaming).  Nothing is collected to the
driver except model coefficients, scaling statistics and metrics.
"""

__all__ = ["functions", "sources", "operators", "plans", "models", "streaming"]
