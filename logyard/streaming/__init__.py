"""Structured Streaming versions of the weekly units and monthly revenue
reports: order lines arrive as a stream and the result table is upserted."""
