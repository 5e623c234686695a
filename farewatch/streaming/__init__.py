"""Structured Streaming jobs for the pipeline and its monitors.

The jobs accept arbitrarily late data, so they use no watermark. Their results are independent of
arrival order and micro-batch boundaries.
"""
