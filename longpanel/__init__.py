"""Assembly of longitudinal survey panels on Spark.

Reads fixed-width section files through their layout programs, harmonises field names that
change from year to year, attaches household answers to respondents, reshapes wide
person-level files to long form and joins every source into one row per person per wave.
"""

__version__ = "0.1.0"
