"""Readers and writers for schedule exports, input tables, text reports and stored tables."""
