"""Streaming jobs that incrementally update stored tables as files land in a folder.

None of them uses a watermark: orders can be corrected months later, so late-arriving rows are never
dropped. Each job returns its running `StreamingQuery`.
"""
