"""Declarative data quality rules, quality gates, report history, audits and retention."""
