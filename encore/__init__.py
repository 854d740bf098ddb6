"""encore: collaborative filtering for implicit feedback on Spark.

From a log of member-song plays, encore builds the interaction matrix,
reproducible training samples and ID dictionaries, computes cosine
neighbours of members and songs, produces named top-N lists with
user-based, item-based and implicit-feedback ALS models, and measures
their precision. Every operator takes and returns DataFrames, so a
whole table of members is served by one Spark plan.
"""

__version__ = "0.1.0"
