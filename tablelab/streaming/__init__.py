"""Incremental versions of the current-table jobs, on Structured Streaming.

Both keep a keyed "current" table up to date from an append-only feed.  The
merge rule (greatest (time, tie-breaker) wins) is a streaming aggregation
whose state lives in the query's checkpoint, and every micro-batch writes the
keys it changed to its own epoch folder of the target.  Re-running an epoch
after a failure rewrites the same folder, and a restart resumes from the
checkpoint, so the final table never depends on how the feed was batched.
"""
