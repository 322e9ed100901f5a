"""Structured Streaming jobs over landing folders: incremental loads of the
price table and running figures that stay exact when old rows arrive late.

Every job keeps its progress and state in a checkpoint folder, so a stopped
query resumes where it left off without losing or repeating input.
"""
