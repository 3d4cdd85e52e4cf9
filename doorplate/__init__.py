"""Match messy postal addresses to a gazetteer of address points, on Apache Spark."""

__version__ = "0.1.0"
