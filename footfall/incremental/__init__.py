"""Incrementally updated tables. Batches may arrive in any order and are applied exactly once.

A batch is either a streaming micro-batch or a delivery (all lines with the same `file_date`).
"""
