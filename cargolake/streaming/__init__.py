"""Structured Streaming jobs over the scanner feed and the upload folder.

Every job keeps its progress in a checkpoint folder and writes its table
from ``foreachBatch`` in a way that is safe to repeat: a micro-batch that is
replayed after a failure overwrites exactly the output it wrote before.
"""
