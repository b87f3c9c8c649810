"""Order deduplication, margin reporting and data-quality jobs on Apache Spark."""

from marginbook.window import ReportWindow

__all__ = ["ReportWindow"]
