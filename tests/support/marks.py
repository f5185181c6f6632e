"""Pytest marks for individual cases of a parametrised test."""

import pytest


def slow_param(*values):
    return pytest.param(*values, marks=pytest.mark.slow)
