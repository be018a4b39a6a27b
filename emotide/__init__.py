"""Emotion analytics for short social posts, as PySpark jobs.

Subpackages: ``functions`` (Column functions and scorers), ``operators``
(DataFrame transformations), ``sources`` (CSV exports, sentence envelopes,
the message feed), ``plans`` (runnable reports and jobs over a folder of
tables) and ``streaming`` (Structured Streaming jobs over the feed).
"""

__version__ = "0.1.0"
