"""Secrets under very many layers, and the open ones against the plain patterns."""

import re

import pytest

from burstwatch.llm.secrets import find_secrets
from burstwatch.sources.tables import read_table

# Made up for the test.
SECRET = "password=hunter2hunter2"


@pytest.mark.parametrize("levels", [1, 2, 3, 50, 10_000])
def test_escapes_of_escapes_are_all_taken_off(levels):
    text = "x " + SECRET.replace("=", "%" + "25" * (levels - 1) + "3D") + " y"
    assert ("assign", 2, len(text) - 2) in find_secrets(text)[1]
    text = "x " + SECRET.replace("=", "\\" + "u005c" * (levels - 1) + "u003d") + " y"
    assert ("assign", 2, len(text) - 2) in find_secrets(text)[1]


def test_many_different_layers_end():
    text = SECRET
    for level in range(400):  # URL and Unicode escapes in turn can't be taken off at once
        text = text.replace("%", "\\u0025") if level % 2 else text.replace("\\", "%5C").replace("=", "%3D")
    assert any(kind == "assign" for kind, _, _ in find_secrets(text)[1])


def test_open_secrets_equal_the_plain_patterns(spark, sf001):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = 0
    for row in read_table(spark, sf001, "documents").select("text").collect():
        text = row.text or ""
        plain = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 8]
        plain += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        plain += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        open_ones, every = find_secrets(text)
        assert sorted(open_ones) == sorted(plain) and set(open_ones) <= set(every)
        found += len(plain)
    assert found
