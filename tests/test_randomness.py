"""Secrets found by what they look like. All keys, tokens and passwords here are made up for the test."""

from __future__ import annotations

import json

import pytest

from confsift.functions.randomness import looks_random
from confsift.functions.udfs import sanitize_json

KEY = "q7RtZ2mKx9LpW4vB"


@pytest.mark.parametrize("text", [KEY, f"Bearer {KEY}", f"https://api.example.org/v1?key={KEY}", "Dk3$xP9w!Lq2Zr7T"])
def test_secrets_look_random(text):
    assert looks_random(text)


@pytest.mark.parametrize("text", [
    "", "short1A", "onlyNewFilesFromServer1", "SELECT t.customerId, COUNT(*) FROM Raw.Orders2024 t WHERE t.isActive", "ZELKADUL_FIUX88",
    "550e8400-e29b-41d4-a716-446655440000", "files/9e107d9d372bb6826bd81d3542a419d6/part-0001.csv", "2024-01-01T00:00:00Z", "é" * 40, "1" * 5000])
def test_names_ids_hashes_and_queries_do_not(text):
    assert not looks_random(text)
