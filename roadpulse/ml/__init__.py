"""Severity classification with Spark MLlib: training split, candidate
search under time limits, stored model, scoring and evaluation."""
