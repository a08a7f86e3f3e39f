"""Structured Streaming jobs that update their results incrementally.

Each ``start_*`` function takes streaming DataFrames from any source and a folder for its output and
checkpoint. Restarting with the same folder resumes from the checkpoint. Bills can arrive months
late and late data must not be dropped, so none of the jobs sets a watermark.

Each ``stream_*`` function replays stored tables through such a job and returns the final result.
"""
