"""PII detection using rules and context patterns bootstrapped from the corpus.

Rule-based matches are the *seeds*. The tokens around a seed, or around any other candidate
identifier, are its context *patterns*. Patterns and identifiers form a bipartite graph: a pattern
is trusted when most of its identifiers are PII, and an identifier is classified as PII when it
occurs in a trusted pattern. A few iterations discover identifiers that no rule matches, and every
occurrence of them is then tagged.
"""

import re
import string
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    greatest,
    inline,
    lit,
    pandas_udf,
    sha2,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.corpus import document_bytes, join_by_id, read_corpus, to_utf8_bytes
from tillroll.llm.texts import Texts, byte_set, slices
from tillroll.operators.joins import lookup
from tillroll.workspace import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metric,
)

BASE_KINDS = ("email", "ip", "card", "phone")
BOOTSTRAP_ROUNDS = 3
MIN_CONFIDENCE = 0.5

# Discounts a discovered identifier's score relative to the confidence of the pattern that found it.
_DAMPING = 0.9
_CONTEXT_CHARACTERS = 48

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ASSIGNED_VALUE = re.compile(r"""[=:] ?["']?([A-Za-z0-9_/+-]{20,})""")
_SECRET_NAME = re.compile(r"""(?:token|secret|password|key)["']? ?\Z""", re.IGNORECASE)
_IDENTIFIER_START = string.ascii_letters + "_-"
_IDENTIFIER_REST = re.compile(
    r"[0-9](?:[A-Za-z0-9_]|[./-](?=[A-Za-z0-9])|(?<=[0-9]) (?=[0-9]))*"
)
_CONTEXT_TOKEN = re.compile(r"[^\W\d]+|\d+|\S")
_NOT_DIGIT = re.compile("[^0-9]")
_PII_HINT_BYTES = byte_set(b"0123456789@")

_MENTIONS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value": pa.string(),
            "patterns": pa.list_(pa.string()),
        }
    )
)

Span = tuple[str, int, int]


def find_personal_data(
    docs: DataFrame,
    rounds: int = BOOTSTRAP_ROUNDS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the PII ``spans`` per ``doc_id``: ``kind``, plus ``start`` and ``end`` in code points.

    Spans are ordered by kind and start. Rules detect ``email``, ``ip``, ``card`` (Luhn-validated),
    ``phone`` and ``secret`` (assigned values); spans of different kinds may overlap. Bootstrapping
    runs for at most ``rounds`` rounds and adds ``identifier`` spans, using patterns whose PII ratio
    has a lower confidence bound of at least ``min_confidence``. Null text has no spans, rows with
    a null id are dropped, and documents are deduplicated by id.
    """

    def build_spans() -> DataFrame:
        fields = "kind:string,start:long,end:long,value:string,patterns:array<string>"
        schema = f"doc_id long, all array<struct<{fields}>>"
        extracted = document_bytes(docs).mapInArrow(_extract_mentions, schema)
        extracted = materialize(
            extracted.withColumn("all", transform("all", _hash_mention)), "mentions"
        )
        mentions = extracted.select("doc_id", inline("all"))
        discovered = _bootstrap_identifiers(mentions, rounds, min_confidence)
        span = struct(lit("identifier").alias("kind"), "start", "end")
        identifier_spans = (
            lookup(
                mentions.where(col("kind").isNull()), discovered, ["value"], how="inner"
            )
            .groupBy("doc_id")
            .agg(sort_array(collect_list(span)).alias("added"))
        )
        seeds = F.filter("all", lambda mention: mention.kind.isNotNull())
        seeds = transform(
            seeds, lambda mention: mention.dropFields("value", "patterns")
        )
        spans = concat(seeds, coalesce("added", array())).alias("spans")
        return extracted.join(identifier_spans, "doc_id", "left").select(
            "doc_id", spans
        )

    return materialize_with_cleanup(docs.sparkSession, "spans", build_spans)


def redact(docs: DataFrame, pii_spans: DataFrame) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged. Texts without spans, including null texts, are unchanged.
    """
    spans_col = f"spans_{uuid.uuid4().hex}"
    pii_spans = materialize(
        pii_spans.where(size("spans") > 0).toDF("doc_id", spans_col), "spans"
    )
    has_pii = col(spans_col).isNotNull()
    redacted = pandas_udf(_redact_texts, "string")(
        when(has_pii, to_utf8_bytes("text")), spans_col
    )
    text = when(has_pii, redacted).otherwise(col("text"))
    return join_by_id(docs, pii_spans, "left").withColumn("text", text).drop(spans_col)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's rule-based PII counts and all of its spans serialized as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return find_personal_data(read_corpus(spark, tables_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def _hash_mention(mention: Column) -> Column:
    """Hash the value and patterns to keep raw PII off shared storage; the graph only needs keys."""
    patterns = transform(mention.patterns, lambda pattern: xxhash64(pattern))
    return mention.withField("value", xxhash64(mention.value)).withField(
        "patterns", patterns
    )


def _bootstrap_identifiers(
    mentions: DataFrame, rounds: int, min_confidence: float
) -> DataFrame:
    """Return the ``value`` and ``belief`` score of each identifier found by a trusted pattern.

    An identifier counts once per pattern, so duplicated text adds no evidence. Confidence is the
    lower bound of the Wilson score interval, so a pattern must occur with several identifiers.
    """
    edges = (
        mentions.select(explode("patterns").alias("pattern"), "value", "kind")
        .groupBy("pattern", "value")
        .agg((F.count("kind") > 0).alias("is_seed"))
    )
    edges = materialize(edges, "edges")
    candidates = edges.where(~col("is_seed"))
    pii_ratio = col("share")
    n = col("seen")
    z = 1.96
    margin = z * sqrt(pii_ratio * (1 - pii_ratio) / n + z**2 / 4 / n / n)
    confidence = ((pii_ratio + z**2 / 2 / n - margin) / (1 + z**2 / n)).alias(
        "confidence"
    )
    discovered = candidates.limit(0).select("value", lit(0.0).alias("belief"))
    count = 0
    for _ in range(rounds):
        belief = greatest(col("is_seed").cast("double"), "belief")
        trusted_patterns = (
            lookup(edges, discovered, ["value"])
            .groupBy("pattern")
            .agg(avg(belief).alias("share"), F.count("*").alias("seen"))
            .select("pattern", confidence)
            .where(col("confidence") >= min_confidence)
        )
        beliefs = (
            lookup(
                candidates,
                materialize(trusted_patterns, "patterns"),
                ["pattern"],
                how="inner",
            )
            .groupBy("value")
            .agg((_DAMPING * F.max("confidence")).alias("belief"))
        )
        previous_count = count
        discovered, count = materialize_with_metric(
            beliefs, "identifiers", F.count("*")
        )
        if count == previous_count:
            break
    return discovered


def _extract_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = Texts.of(batch)
        hint_counts = texts.count(_PII_HINT_BYTES, texts.offsets[:-1])
        mentions = [
            _find_text_mentions(text.decode(errors="replace")) if hint_count else []
            for text, hint_count in zip(batch["text"].to_pylist(), hint_counts)
        ]
        yield pa.record_batch(
            {"doc_id": texts.ids, "all": pa.array(mentions, _MENTIONS_TYPE)}
        )


def _find_text_mentions(text: str) -> list[tuple]:
    """Return seeds, then candidate identifiers (null kind), each with its value and patterns."""
    spans: list[tuple] = list(find_seed_spans(text))
    seed_mask = bytearray(len(text))
    for _, start, end in spans:
        seed_mask[start:end] = b"\1" * (end - start)
    for start, end in _find_matches_with_prefix(
        text, _IDENTIFIER_REST, _IDENTIFIER_START
    ):
        value = text[start:end].lstrip("_-")
        if (
            len(value) >= 7
            and len(_extract_digits(value)) >= 4
            and 1 not in seed_mask[start:end]
        ):
            spans.append((None, end - len(value), end))
    return [
        (
            kind,
            start,
            end,
            text[start:end].lower(),
            _extract_context_patterns(text, start, end),
        )
        for kind, start, end in spans
    ]


def find_seed_spans(text: str) -> Iterator[Span]:
    """Yield ``(kind, start, end)`` for the leftmost non-overlapping rule matches of each kind."""
    for start, end in _find_matches_with_prefix(text, _DOMAIN, _LOCAL_PART, at_least=1):
        yield "email", start, end
    for match in _IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        if 16 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 8 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()
    for match in _ASSIGNED_VALUE.finditer(text):
        name = text[max(match.start() - 12, 0) : match.start()]
        if _extract_digits(match[1]) and _SECRET_NAME.search(name):
            yield "secret", *match.span(1)


def _find_matches_with_prefix(
    text: str, pattern: re.Pattern, prefix_chars: str, at_least: int = 0
) -> Iterator[tuple]:
    """Yield the start and end of each ``pattern`` match, extended left over ``prefix_chars``.

    A regex starting with the prefix would take quadratic time on a very long word.
    """
    cursor = 0
    for match in pattern.finditer(text):
        start = cursor + len(text[cursor : match.start()].rstrip(prefix_chars))
        cursor = match.start()
        if match.start() - start >= at_least:
            cursor = match.end()
            yield start, match.end()


def _extract_digits(text: str) -> str:
    return _NOT_DIGIT.sub("", text)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's same-line contexts: the preceding 1-3 tokens, and both adjacent tokens."""
    before = text[max(start - _CONTEXT_CHARACTERS, 0) : start].rpartition("\n")[2]
    after = text[end : end + _CONTEXT_CHARACTERS].partition("\n")[0]
    left, right = (
        _CONTEXT_TOKEN.findall(context.lower()) for context in (before, after)
    )
    patterns = [[*left[-count:], "_"] for count in (1, 2, 3)] + [
        [*left[-1:], "_", *right[:1]]
    ]
    return sorted(
        {
            " ".join(pattern)
            for pattern in patterns
            if any(token.isalpha() for token in pattern)
        }
    )


def _redact_texts(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def redact_text(text: str, text_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in sorted(text_spans, key=lambda span: (span["start"], -span["end"])):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
            cursor = max(cursor, span["end"])
        return "".join(parts) + text[cursor:]

    results = [
        raw and redact_text(raw.decode(errors="replace"), s)
        for raw, s in zip(texts, spans)
    ]
    return pd.Series(results, dtype=object)
