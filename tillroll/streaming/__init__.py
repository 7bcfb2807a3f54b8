"""Structured Streaming jobs.

No job uses a watermark, because rows arriving months after the sale must still be counted. Each `start_*`
function returns its running query. Without an `interval`, the query processes all available data and stops.
Restarting from the same checkpoint resumes without losing or duplicating rows.
"""
