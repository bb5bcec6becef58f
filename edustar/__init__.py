"""edustar: a Spark-native star-schema and price-model analysis for ed-tech sales.

The library turns the sheets a sales team exports (revenue and pricing rows,
learner profile rows, or the workbook files themselves) into a cleaned master
table, a fact table of sales, a user dimension and a product dimension, fits a
random-forest price model with MLlib, and returns the data behind the usual
charts (price histogram, users per age group, price against duration, actual
against predicted) as DataFrames.

Every public function takes and returns DataFrames; nothing row-level is
collected to the Spark driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
