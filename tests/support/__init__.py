"""Shared test data, comparison helpers and pure-Python reference implementations."""

import pytest

pytest.register_assert_rewrite("tests.support.tables")
