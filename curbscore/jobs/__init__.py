"""Batch jobs: each reads its inputs from paths, writes tables under ``output`` and reports counts.

Every job is idempotent: it can be rerun, or restarted at any point, without duplicating data.
"""
