"""Readers for stored tables, XML exports, ARFF files and the sentiment lexicon."""
