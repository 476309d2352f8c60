"""cxlens: customer-experience analytics for a retail bank, written as Spark DataFrame jobs.

The library reads a star of customer-feedback tables (customers, channels, calendar days,
NPS answers, CSAT answers and service contacts), loads raw NPS answers incrementally, validates
the star, and computes net promoter score (NPS), customer satisfaction (CSAT) and first-contact
resolution (FCR) at any grain: monthly reports, dashboard measures, alerts, churn-risk tiers and
streaming monitors.

Every operator is a function from DataFrames to a DataFrame built from built-in Spark
expressions, so Catalyst prunes columns, pushes filters into the Parquet scans and keeps the work
inside whole-stage code generation.
"""

from cxlens.sources.tables import Star, load_star

__all__ = ["Star", "load_star"]
