"""Streaming jobs that update tables incrementally as source rows arrive.

Source rows arrive days late and out of order, so no stream uses a watermark: results are independent of batch
boundaries and arrival order. Each job processes the available data and returns, or runs continuously with
``every="1 minute"``. Restarting with the same ``output`` resumes from the checkpoint. If a new source snapshot
updates or deletes an ingested row, the job rebuilds its tables, so they always match a fresh run.
"""
