"""Allow or block pages by matching their URLs against wildcard rules."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_extract

from viewloom.errors import ParameterError
from viewloom.limits import Limit
from viewloom.llm.documents import ascii_lower
from viewloom.llm.kernels.shift_and import GlobAutomaton
from viewloom.llm.runtime import share
from viewloom.sources.scratch import materialize
from viewloom.sources.tables import require_columns

ALLOW, BLOCK = "allow", "block"

# Rule bytes per broadcast automaton, which is about 128 times as large. Larger rule sets take more passes.
MAX_RULE_BYTES = Limit("spark.viewloom.maxRuleBytes", 2**18)

_HOST_AND_PATH_REGEX = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a path prefix on a host and all its subdomains.

    ``pattern`` is the host followed by the path prefix, as in ``example.com/en/``. ``?`` matches one
    character and ``*`` matches any sequence without a slash. In the path, ``**`` matches any sequence,
    including slashes. A backslash escapes the next character.
    """

    verdict: str
    pattern: str

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ParameterError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def globs(self) -> list[str]:
        """The rule expanded into glob patterns over the concatenated host and path."""
        host, slash, path = self.pattern.partition("/")
        host = re.sub(r"\*+", "*", host).encode().lower().decode()
        path_globs = [f"/{path}**"] if slash else ["", "/**"]
        return [
            f"{subdomains}{host}{path_glob}"
            for subdomains in ("", "*.")
            for path_glob in path_globs
        ]


def classify_urls(
    pages: DataFrame, rules: Iterable[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Classify each row's ``url`` by the longest matching rule, without a shuffle.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z lower-cased, and
    the path from there up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.
    Ties in length go to block rules, then to the lexicographically smaller pattern.

    Returns one row per row of ``pages``, including duplicates and null ids: ``page_id``, ``host``,
    ``path``, the ``rule`` and its ``verdict``, or null and ``default`` if no rule matches. URLs are
    never truncated, other columns are not read, and an empty table returns no rows.
    """
    require_columns(pages, ["page_id", "url"], "pages")
    default_verdict = lit(UrlRule(default, "").verdict)
    url = coalesce(col("url").cast("string"), lit(""))
    null_string = lit(None).cast("string")
    classified = pages.select(
        "page_id",
        ascii_lower(regexp_extract(url, _HOST_AND_PATH_REGEX, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_REGEX, 2).alias("path"),
        null_string.alias("rule"),
        null_string.alias("verdict"),
    )
    rule_batches = _partition_rules_by_precedence(rules, MAX_RULE_BYTES.of(pages))
    for rule_batch in rule_batches:
        matcher = _compile_rules(rule_batch, pages)
        classified = _apply_first_matching_rule(classified, matcher)
        if rule_batch is not rule_batches[-1]:
            classified = materialize(classified)
            matcher.destroy()
    return classified.withColumn("verdict", coalesce("verdict", default_verdict))


def _partition_rules_by_precedence(
    rules: Iterable[UrlRule], batch_bytes: int
) -> list[list[UrlRule]]:
    """Sort the rules by descending precedence and split them into batches that each fit one automaton."""
    ranked = sorted(
        set(rules),
        key=lambda rule: (-len(rule.pattern), rule.verdict != BLOCK, rule.pattern),
    )
    cumulative_bytes = dict(
        zip(ranked, accumulate(len(rule.pattern.encode()) for rule in ranked))
    )
    return [
        list(batch)
        for _, batch in groupby(
            ranked, key=lambda rule: cumulative_bytes[rule] // batch_bytes
        )
    ]


def _compile_rules(rules: list[UrlRule], pages: DataFrame) -> Broadcast:
    """Compile the rules' globs into an automaton and broadcast it with each glob's rule and verdict."""
    glob_rules = [
        {"rule": rule.pattern, "verdict": rule.verdict}
        for rule in rules
        for _ in rule.globs
    ]
    automaton = GlobAutomaton([glob for rule in rules for glob in rule.globs])
    return share(
        pages.sparkSession, (automaton, pa.RecordBatch.from_pylist(glob_rules))
    )


def _apply_first_matching_rule(pages: DataFrame, matcher: Broadcast) -> DataFrame:
    """Assign the first matching rule to each page that is still unmatched."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, glob_rules = matcher.value
        for batch in batches:
            glob_indices = automaton.first_match(batch["canonical"])
            matched_rules = glob_rules.take(
                pa.array(glob_indices, mask=glob_indices < 0)
            )
            rule_columns = {
                name: pc.coalesce(batch[name], matched_rules[name])
                for name in glob_rules.column_names
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("page_id", "host", "path")}
                | rule_columns
            )

    return pages.withColumn("canonical", concat("host", "path")).mapInArrow(
        match_partition, pages.schema
    )
