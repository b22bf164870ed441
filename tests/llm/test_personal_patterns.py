"""Fixed patterns of personal data on long and random texts. All of them are made up for these tests."""

import random
import re
import time

from normfence.llm.personal_data import pattern_spans

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")


def test_spans_equal_the_plain_patterns():
    drawn = random.Random(9)
    for _ in range(3000):
        text = "".join(drawn.choices("a1.@_-+ é2", weights=[3, 5, 5, 2, 1, 1, 1, 1, 1, 3], k=40))
        found = pattern_spans(text)
        assert [s[1:] for s in found if s[0] == "email"] == [m.span() for m in EMAIL.finditer(text)]
        ips = [m.span() for m in IP.finditer(text) if all(int(part) <= 255 for part in m.group().split("."))]
        assert [s[1:] for s in found if s[0] == "ip"] == ips


def test_long_runs_take_time_in_proportion():
    started = time.monotonic()
    for text in ("7" * 1_000_000, "a" * 1_000_000 + "@", "a" * 500_000 + "@b " + "1." * 200_000, "a@" * 300_000):
        pattern_spans(text)
    assert time.monotonic() - started < 30
