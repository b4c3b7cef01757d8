"""Incremental jobs on Structured Streaming.

Every job reads its table as a file stream, keeps its progress (and, where it aggregates, its
state) in a checkpoint folder, and writes each micro-batch's output once under
`<table>/batch_id=<n>`: the folder is written under a hidden staging name and renamed into place,
and a batch that already has its folder is skipped. A restart therefore replays the last batch
without losing or repeating anything. Current values are read back as the latest row per key.
"""
