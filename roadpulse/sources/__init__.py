"""Readers of landed incident data and writers of published datasets."""
