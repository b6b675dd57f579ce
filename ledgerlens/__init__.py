"""ledgerlens: product, revenue and marketing analytics for a consumer-wallet app on Spark.

From four raw tables (signups, app events, wallet transactions, daily marketing spend) it
builds an onboarding funnel, retention cohorts, daily KPIs, channel attribution, lifetime
value, payback and profitability, and checks the quality of inputs and outputs.  Every model
is a function from DataFrames to a DataFrame made of Spark's built-in expressions.
"""

__version__ = "0.1.0"
