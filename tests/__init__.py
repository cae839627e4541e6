"""Tests for the library. All texts and products are synthetic."""
