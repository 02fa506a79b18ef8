"""Test data builders and independent reference implementations for validating the library."""
