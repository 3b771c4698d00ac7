"""Structured Streaming jobs for incoming reviews, exports and predictions.

No job sets a watermark, because late events must never be dropped. Each job stores its checkpoint next
to its output, so it can be stopped and restarted at any time without losing or duplicating rows.
"""
