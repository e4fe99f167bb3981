"""Structured Streaming jobs that update warehouse tables as connectors land new files.

Unless its `TriggerConfig` sets an interval, a job processes all available files and then returns.
When rerun, on a schedule or after a crash, it resumes from its checkpoint. Late data is never
dropped, so there are no watermarks, and state that grows with the data is stored on disk.
"""
