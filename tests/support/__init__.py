"""Test data helpers and simple, unoptimized reference implementations of the jobs."""

import pytest

pytest.register_assert_rewrite("tests.support.data", "tests.support.expectations")
