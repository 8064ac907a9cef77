"""Structured Streaming jobs that incrementally update output tables.

Each call processes all input that has arrived since the last call with the same ``out_dir``, in
micro-batches of ``files_per_batch`` files, then stops and returns the output table.
"""
