"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Records can be entered or resent years late, so none of these jobs uses a watermark. Results do not
depend on arrival order or batch boundaries, and replaying a micro-batch after a restart is
idempotent.
"""
