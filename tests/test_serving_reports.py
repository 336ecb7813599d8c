"""Tags of unknown keys taken apart, and routers' branches compared by reward."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql
from vireo.functions.json_paths import leaves
from vireo.plans import serving


@pytest.mark.parametrize("job", [serving.request_tag_breakdown, serving.route_reward_comparison], ids=lambda job: job.__name__)
def test_matches_sql(spark, small, job):
    assert_matches_sql(job(spark, small), job.__name__, small)


@pytest.mark.parametrize(
    "text, expected",
    [
        ('{"a": {"b": {"c": "x y"}, "d": 1.50}, "e": null}', [("a.b.c", "x y"), ("a.d", "1.50"), ("e", "null")]),
        ('{"list": [1, {"k": "a  b"} , [ ]], "none": { }, "t": true}', [("list", '[1,{"k":"a  b"},[]]'), ("none", "{}"), ("t", "true")]),
        (r'{"ä ": "{\"a\": 1}", "": {"": "\ud800"}}', [("ä ", '{"a": 1}'), (".", "?")]),
        ("{}", []), ("[1]", []), ('"a"', []), ('{"a": NaN}', []), ('{"a": 1', []), ("", []), (None, []),
    ],
)
def test_leaves(text, expected):
    assert list(leaves(text)) == expected
