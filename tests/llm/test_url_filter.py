"""Test longest-rule precedence and compare the glob automaton with regexes. All URLs are synthetic."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import collect_by_id
from viewloom.errors import ParameterError
from viewloom.llm.kernels.shift_and import GlobAutomaton
from viewloom.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from viewloom.sources.literals import create_small_df

GLOBS = st.lists(
    st.sampled_from(["a", "b", "/", "é", "?", "*", "**", r"\*"]), max_size=7
).map("".join)


def glob_to_regex(glob: str) -> str:
    wildcards = {"?": "[^/]", "*": "[^/]*", r"\*": r"\*"}
    return re.sub(r"\\\*|\*+|\?", lambda match: wildcards.get(match[0], ".*"), glob)


def pages(spark, urls):
    return create_small_df(spark, enumerate(urls), "page_id long, url string")


@settings(deadline=None, max_examples=400)
@given(
    st.integers(0, 130),
    st.lists(GLOBS, max_size=30),
    st.lists(st.text("ab/é*", max_size=8), min_size=1),
)
def test_first_match_agrees_with_regex_reference(padding, globs, texts):
    globs = ["x" * padding, *globs]
    match_indices = [
        [i for i, glob in enumerate(globs) if re.fullmatch(glob_to_regex(glob), text)]
        for text in texts
    ]
    expected = [min(indices, default=-1) for indices in match_indices]
    assert GlobAutomaton(globs).first_match(pa.array(texts)).tolist() == expected


def test_classify_urls_handles_wildcards_ties_and_default_verdict(spark):
    rules = [
        (ALLOW, "CDN?.test"),
        (ALLOW, "test/*/a"),
        (BLOCK, "test/b/*"),
        (ALLOW, "test/**.pdf"),
    ]
    urls = [
        "x://cdn1.test",
        "x://cdn12.test/",
        "x://test/c/a",
        "x://test/b/a",
        "x://test/b/c/d.pdf",
    ]
    classified_df = classify_urls(
        pages(spark, urls), [UrlRule(*rule) for rule in rules], default=BLOCK
    )
    assert collect_by_id(classified_df, "verdict") == {
        0: ALLOW,
        1: BLOCK,
        2: ALLOW,
        3: BLOCK,
        4: ALLOW,
    }
    with pytest.raises(ParameterError):
        UrlRule("maybe", "test/")
