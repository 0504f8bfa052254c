"""Analyses over the crash tables, each a lazy DataFrame plan.

:mod:`analyses` holds the eight headline questions; the other modules hold
breakdowns, data-quality views, row joins and filters, approximate counts,
VIN linkage, predictive models and the CSV batch job.
"""
