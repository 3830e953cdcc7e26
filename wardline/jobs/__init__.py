"""Batch entry points: each validates its input, runs one stage and writes its output."""
