"""Test suite for siftwell."""
