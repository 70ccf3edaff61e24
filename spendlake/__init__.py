"""Advertising-spend analytics on Apache Spark.

Loads messy CSV exports into an append-only fact table, computes spend,
conversions, revenue, customer acquisition cost (CAC) and return on ad spend
(ROAS) over date ranges and dimensions, and answers a log of plain-language
questions, all as DataFrame and Structured Streaming jobs.
"""
