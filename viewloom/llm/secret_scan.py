"""Detect credentials in text with regex patterns, and a conditional random field for those they miss."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, length, lit, substr

from viewloom.errors import ParameterError
from viewloom.functions.randomness import DEFAULT_SEED, random_bucket
from viewloom.llm.documents import DOC, TEXT, sample_by_hash, select_texts
from viewloom.llm.kernels.batches import iter_chunks, lists, sizes_to_offsets
from viewloom.llm.kernels.crf import (
    BEGIN,
    INSIDE,
    OUTSIDE,
    ChainModel,
    TaggedSequences,
    tags_to_spans,
)
from viewloom.llm.kernels.token_features import TokenBatch
from viewloom.llm.runtime import share
from viewloom.llm.secret_examples import Example, generate_synthetic_examples
from viewloom.llm.secret_patterns import PATTERNS, TAGGER_KIND, Span, find_pattern_spans

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

_PASSAGE_CHARS = 240
_MINIBATCH_SIZE = 100
_EPOCHS = 4
_CHAIN_TOKENS = 512

# Small enough for all of a chunk's feature arrays to fit in the CPU cache.
_CHUNK_BYTES = 2**18


def fit_secret_tagger(
    docs: DataFrame,
    n_examples: int = 8000,
    labelled: Iterable[Example] = (),
    seed: int = DEFAULT_SEED,
) -> ChainModel:
    """Train a tagger on ``n_examples`` texts with synthetic secrets, plus any ``labelled`` examples.

    Background text comes from at most ``n_examples`` documents, sampled by a hash of their id, with
    one short passage from each. If the table is empty, the generated texts contain only synthetic lines.
    """
    if n_examples < 1:
        raise ParameterError("n_examples must be positive")
    start = random_bucket(greatest(length(TEXT) - _PASSAGE_CHARS, lit(1)), DOC) + 1
    passages = select_texts(docs).select(
        DOC, substr(TEXT, start, lit(_PASSAGE_CHARS)).alias(TEXT)
    )
    sample = sample_by_hash(passages, n_examples).toArrow().sort_by(DOC)[TEXT]
    # Drop the first and last word: they may be truncated, and a partial secret would go unlabelled.
    trimmed_passages = pc.replace_substring_regex(
        sample, r"\A\S*\s|\s\S*\z", ""
    ).to_pylist()
    examples = [
        *generate_synthetic_examples(trimmed_passages, n_examples, seed),
        *labelled,
    ]
    shuffled = (
        examples[i] for i in np.random.default_rng(seed).permutation(len(examples))
    )
    batches = map(
        tagged_chains, iter(lambda: list(islice(shuffled, _MINIBATCH_SIZE)), [])
    )
    return ChainModel.fit([batch for batch in batches if len(batch.tags)], _EPOCHS)


def find_secrets(
    docs: DataFrame,
    tagger: ChainModel,
    replacement: str | None = None,
    whole_matches: bool = False,
) -> DataFrame:
    """Scan the full text of every document for secrets, in a single pass with no shuffle.

    Returns each document's ``spans``, with ``kind``, ``start`` and ``end`` in code points. Spans are
    sorted by start, then by kind in this order: 'assign', 'access' and 'hex' for pattern matches, which
    may overlap, and 'tagged' for tagger predictions not contained in any single pattern match.
    An empty or null text has no spans. If ``replacement`` is given, the result also includes ``text``,
    with every range covered by secrets replaced. With ``whole_matches``, an 'assign' span starts at
    the name before its secret, as in ``token=...``; the name is never redacted.
    """
    broadcast_tagger = share(docs.sparkSession, tagger)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            detected = find_secret_spans(chunk[TEXT], broadcast_tagger.value)
            reported = (
                list(map(_expand_to_whole_matches, chunk[TEXT], detected))
                if whole_matches
                else detected
            )
            flat = pa.array([span for spans in reported for span in spans], _SPAN_TYPE)
            columns = {
                DOC: chunk[DOC],
                "spans": lists(
                    sizes_to_offsets([len(spans) for spans in reported]), flat
                ),
            }
            if replacement is not None:
                texts_with_spans = zip(chunk[TEXT].to_pylist(), detected)
                columns[TEXT] = [
                    _redact(text, spans, replacement)
                    for text, spans in texts_with_spans
                ]
            yield pa.record_batch(columns)

    schema = f"{DOC} long, spans array<struct<kind: string, start: long, end: long>>"
    return select_texts(docs).mapInArrow(
        scan_partition, schema if replacement is None else f"{schema}, {TEXT} string"
    )


def find_secret_spans(texts: pa.Array, tagger: ChainModel) -> list[list[Span]]:
    """Return the secret spans of each text, sorted by start."""
    spans_by_text = [[] for _ in range(len(texts))]
    for kind, (pattern, _) in PATTERNS.items():
        for i in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
            spans_by_text[i] += find_pattern_spans(texts[i].as_py(), kind)
    coverage = [
        _build_span_coverage(spans) if spans else None for spans in spans_by_text
    ]
    tokens = TokenBatch(texts)
    tags = tagger.decode(tagger.emissions(tokens.features()), tokens.offsets)
    for i, start, end in np.column_stack(
        tokens.located(*tags_to_spans(tags, tokens.offsets))
    ).tolist():
        if (
            coverage[i] is None
            or coverage[i][1][np.searchsorted(coverage[i][0], start, side="right")]
            < end
        ):
            spans_by_text[i].append(Span(TAGGER_KIND, start, end))
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_text]


def tagged_chains(examples: Sequence[Example]) -> TaggedSequences:
    """Build features and BIO tags for all tokens. Long texts are split into sequences, never within a secret."""
    tokens = TokenBatch(pa.array([text for text, _ in examples], pa.string()))
    indices = np.arange(len(tokens.starts))
    text_indices, starts, ends = tokens.located(indices, indices)
    tags = np.full(len(indices), OUTSIDE)
    for (_, spans), segment in zip(
        examples, map(slice, tokens.offsets, tokens.offsets[1:])
    ):
        for start, end in spans:
            covered = indices[segment][
                ends[segment]
                .searchsorted(start, "right") : starts[segment]
                .searchsorted(end)
            ]
            tags[covered], tags[covered[:1]] = INSIDE, BEGIN
    can_split = (tags == OUTSIDE) & (np.roll(tags, 1) == OUTSIDE)
    splits = np.flatnonzero(
        can_split & ((indices - tokens.offsets[text_indices]) % _CHAIN_TOKENS == 0)
    )
    return TaggedSequences(
        np.array(list(tokens.features()), np.int32),
        tags,
        np.union1d(tokens.offsets, splits),
    )


def _expand_to_whole_matches(text: pa.Scalar, spans: list[Span]) -> list[Span]:
    """Extend assignment spans to include the assigned name, and re-sort all spans by start."""
    other_spans = [span for span in spans if span.kind != "assign"]
    if len(other_spans) == len(spans):
        return spans
    assignments = find_pattern_spans(text.as_py(), "assign", whole_matches=True)
    return sorted(assignments + other_spans, key=lambda span: span.start)


def _build_span_coverage(spans: Sequence[Span]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted span starts and the running maximum of their ends, with a leading 0."""
    starts, ends = np.array(sorted(span[1:] for span in spans)).T
    return starts.copy(), np.maximum.accumulate(np.append(0, ends))


def _redact(text: str, spans: Sequence[Span], replacement: str) -> str:
    clean_segments, max_end = [], -1
    for _, start, end in spans:
        if start > max_end:
            clean_segments.append(text[max(max_end, 0) : start])
        max_end = max(max_end, end)
    return replacement.join([*clean_segments, text[max(max_end, 0) :]])
