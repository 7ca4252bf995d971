"""Test data builders and reference implementations of the library's logic."""
