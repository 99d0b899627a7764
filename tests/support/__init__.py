"""Test data, assertion helpers, and naive reference implementations of the jobs."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
