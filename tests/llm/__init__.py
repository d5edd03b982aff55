"""Tests for the text operators. All texts, labels and pages they generate are synthetic."""
