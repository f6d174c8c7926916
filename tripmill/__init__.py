"""Apache Spark pipelines that build reporting tables and models from monthly taxi trip files."""

__version__ = "0.1.0"
