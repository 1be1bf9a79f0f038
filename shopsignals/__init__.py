"""Shop signals: retail clickstream and order analytics on Spark.

The package turns a shop's raw hit, order, member and catalog exports into
hesitation signals (style, spec and price), product relations mined from
baskets, recommender features, recommendations with offline evaluation, and
one offer plus a text-model prompt per shopper.  Every job is a plain
function from DataFrames to DataFrames so Catalyst can prune, push down and
plan the whole chain.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
