"""Helpers for building small test warehouses and comparing results."""

import pytest

pytest.register_assert_rewrite("tests.support.results")
