"""Structured Streaming jobs: tables that keep themselves current as input files arrive.

Each job reads a folder of arriving files, keeps its progress (and any
aggregation state) in a checkpoint folder, and writes a sink that a restart
with the same checkpoint continues without losing or repeating rows.
"""
