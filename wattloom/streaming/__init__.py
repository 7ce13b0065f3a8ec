"""Incremental jobs on Structured Streaming.

Each run processes new files, ``files_per_batch`` at a time, checkpoints after every batch and stops when none remain.
Rerun with the same ``out_dir`` to resume. Records can arrive years late, so there are no watermarks: state that grows
with the data is persisted in tables, and each batch reads only the time partitions it affects.
"""
