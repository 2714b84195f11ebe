"""Structured Streaming jobs, built from the same operators as the batch jobs.

Each job stores its checkpoint and output in a dedicated directory and resumes from that checkpoint on restart.
No job uses a watermark, so late hits and redelivered requests are handled regardless of their delay.
"""
