"""confsift: curate few-shot example sets from saved connector configurations with Spark.

The library turns warehouse tables of JSON configurations, their child rows and their
runs into small, sanitised, validated example sets per component, plus Markdown pages.
Every step is a DataFrame transformation, so the same code runs on a laptop and on a
cluster; see README.md for the list of jobs.
"""

__version__ = "0.1.0"
