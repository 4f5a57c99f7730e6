"""Structured Streaming jobs.

Each job processes all available input files, stops, and returns its stored result. Rerunning it with the same
output directory resumes from its checkpoint. No job sets a watermark, because data can arrive weeks late and must
never be dropped.
"""
