"""Spark jobs that clean raw academic records and report on them.

Three record tables (exam results, placement drives, teaching reviews) arrive
as raw text. The package cleans them, audits their quality, computes KPIs,
breakdowns, distributions and rankings, answers tables of keyword questions
from those metrics, and keeps the metrics current as new files land.
"""
