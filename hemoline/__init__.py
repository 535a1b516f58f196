"""Blood donation analytics on Spark: donation trends, donor retention and supporting datasets."""

__version__ = "0.1.0"
