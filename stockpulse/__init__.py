"""stockpulse: demand, price and stock analytics for marketplace sellers on Spark.

Order lines go in; daily/weekly/monthly sales, past stock-out scores, price
elasticity and response curves, demand forecasts, running-stock projections,
price recommendations and the planner's dashboard questions come out.  Every
operator takes and returns Spark DataFrames and builds one lazy plan.
"""

__version__ = "0.1.0"
