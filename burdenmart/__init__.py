"""burdenmart: a Spark-native star schema and report engine for the hospital burden of disease.

The library stages monthly admission files and yearly population estimates, selects a
cohort by diagnosis code, builds a star schema of five dimensions and two facts, weights
costs by attributable fractions and answers report queries (rates per 100,000, lethality,
length of stay, cost per capita, yearly trends). Every step is a DataFrame function; the
smoking study in :mod:`burdenmart.study` is one configuration of it.
"""

__all__ = ["study", "schemas"]
