"""claimstar: a PySpark engine for claims billing analytics.

It loads raw payer files (CSV and fixed-width text) into all-text staging
tables, builds a star schema (five dimensions and a claims fact), audits data
quality, and answers revenue-cycle questions: payment-to-charge ratios, top
providers, write-offs, spending by city and market concentration.

Every job is a DataFrame-to-DataFrame function, so Catalyst plans the work and
the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
