"""Structured Streaming versions of the jobs.

Every stream removes repeated deliveries of a line with Spark's state store,
keeps its progress in a checkpoint folder and writes through an exactly-once
sink, so a stopped or failed query restarts where it left off without losing
or double counting lines.
"""
