"""gearshift: Spark jobs for second-hand motorcycle market analytics.

The package turns collected classified-ad listings into clean fact tables,
market and segment price series, age-by-mileage cell summaries, backtested
forecasts and buying recommendations.  Every operator is a plain
``DataFrame -> DataFrame`` function that composes with ``DataFrame.transform``
and runs on any Spark cluster; nothing is collected to the driver.
"""

__version__ = "0.1.0"
