"""Streaming jobs for the listing feed. Late records are never dropped, so no job sets a watermark.

Each job takes the feed as a streaming DataFrame and a warehouse, and returns an unstarted writer,
so the caller chooses the source and the trigger. ``feed.replay`` runs a job over a recorded feed.
"""
