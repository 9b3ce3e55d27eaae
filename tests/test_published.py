"""Jobs that write their outputs return what the plain jobs compute, and leave every output behind."""

from __future__ import annotations

import os

import pytest

from quarry.plans import baskets, flights, homes, messages, published


def test_outputs_go_to_a_new_folder_by_default(spark, sf0001):
    first, again = (published.credit_records_rebased(spark, sf0001) for _ in range(2))
    assert first.count() == again.count() > 0
    assert not set(first.inputFiles()) & set(again.inputFiles())
