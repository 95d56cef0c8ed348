"""Test suite for yardmart."""

import pytest

pytest.register_assert_rewrite("tests.support")
