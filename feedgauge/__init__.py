"""Product analytics and experimentation for a news feed and a messenger, on Spark."""

__version__ = "0.1.0"
