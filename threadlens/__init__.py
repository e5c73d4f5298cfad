"""Topic, sentiment and expert analytics for question-and-answer forums, built on PySpark."""

__version__ = "0.1.0"
