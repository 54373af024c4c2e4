"""Texts with very many matches; all secrets are made up for the test."""

from __future__ import annotations

import time

from shoplake.llm import secrets


def test_spans_of_a_text_with_very_many_matches(spark):
    n, one = 300_000, "ä 0123456789abcdef"
    docs = spark.createDataFrame([(1, one * n), (2, one), (3, one * 2 + " AKIA")], "doc_id long, text string")
    began = time.monotonic()
    found = {r.doc_id: r for r in secrets.secret_report(docs).collect()}
    assert time.monotonic() - began < 60
    assert [found[i].n_hex for i in (1, 2, 3)] == [n, 1, 2]
    assert found[1].spans == ",".join(f"hex:{i * 18 + 2}:{i * 18 + 18}" for i in range(n))
    assert found[3].spans == "hex:2:18,hex:20:36"
