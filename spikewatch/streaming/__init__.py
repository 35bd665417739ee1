"""Structured Streaming versions of the daily counts, monthly facts and spike detector.

Each job reads its table as a file stream, keeps its aggregation state in the stream's
checkpoint (so a restart resumes without double counting) and never drops late rows:
there is no watermark, because a late row must still update its own month. Micro-batch
results are appended to per-batch folders (``batch_id=N``); a replayed batch appends the
same rows again, and readers keep one value per key (the latest batch, or a maximum), so
replays change nothing. Nothing is deleted.
"""
