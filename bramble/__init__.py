"""bramble: DataFrame jobs for survey dashboards, classifiers, place search and workout logs.

Every public function either transforms a DataFrame into a DataFrame (``operators``,
``functions``), reads or writes a source (``sources``), runs a named job over a folder of
tables (``plans``) or runs a Structured Streaming query (``streaming``).
"""

__version__ = "0.1.0"
