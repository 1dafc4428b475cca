"""Tables maintained incrementally with Structured Streaming.

Fetched rows may arrive months late, duplicated or out of order, so no stream uses a watermark.
Each keeps bounded state per key that is independent of arrival order.
"""
