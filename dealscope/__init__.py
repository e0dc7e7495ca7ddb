"""dealscope: sales and licence-deal analytics on Spark.

Uploaded deal spreadsheets land as rows; this package cleans them file by file,
publishes one deduplicated deals table, and computes the sales, marketing, churn
and segmentation figures of a deal-analytics service as DataFrame jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
