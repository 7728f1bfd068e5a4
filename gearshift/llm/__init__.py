"""Operators for preparing large text corpora, all on Spark."""
