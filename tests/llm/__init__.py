"""Tests for the training data operators. All texts, pages and addresses are synthetic."""
