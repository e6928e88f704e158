"""Finds credentials in documents and links their parts. Built-in functions only.

A credential has up to three parts: an identifier, a secret and the endpoint that they open. Some
shapes speak for themselves. Others, such as a short password, a user name or a host, are weak
candidates that prose is full of. Those are reported only if a complementary part stands within reach
in the same *scope*: a stretch of text between blank lines, rulers or `[section]` headers.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.functions.lists import bind_value, evaluate_once
from matchflow.llm.bypass import split_by_key
from matchflow.llm.columns import (
    document_key,
    restore_columns,
    restore_columns_with_text,
    stash_columns,
    text_or_empty,
)
from matchflow.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class Detector(NamedTuple):
    """One shape of a credential's part. Its matches are taken leftmost first and do not overlap.

    Attributes:
        pattern: A Java regular expression that ends with the value.
        value_group: The group that holds the value; 0 for the whole match.
        min_length: The least characters of the value. Shorter matches are dropped; none is too long.
        is_weak: Whether it needs a complementary part to be reported.
        hints: Texts of which every match holds one, so that other documents are passed over cheaply.
    """

    kind: str
    role: str | None
    pattern: str
    value_group: int = 0
    min_length: int = 1
    is_weak: bool = False
    hints: tuple[str, ...] = ("",)


def _key_value_detector(
    kind: str, role: str, names: str, value: str, **options
) -> Detector:
    """A detector for `name = value` and `name: value`, in either case and with optional quotes."""
    pattern = rf"""(?i)({names})["']?\x20*[:=]\x20*["']?({value})"""
    return Detector(kind, role, pattern, value_group=2, hints=(":", "="))._replace(
        **options
    )


_SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
_PRIVATE_KEY_LABEL_PATTERN = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?"

DETECTORS = (
    _key_value_detector(
        "assign", SECRET, _SECRET_NAME_PATTERN, "[A-Za-z0-9+/_.=-]+", min_length=12
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}", hints=("AKIA",)),
    Detector("hex", SECRET, "[0-9a-f]{16,}"),
    # What follows where an assigned value goes on with other characters, as in a password with a "!".
    _key_value_detector(
        "assign_rest",
        SECRET,
        _SECRET_NAME_PATTERN,
        r"""[A-Za-z0-9+/_.=-]{12,}+([^\s"',;]*+)""",
        value_group=3,
    ),
    Detector(
        "vendor_token",
        SECRET,
        r"\b(?:gh[pousr]_|github_pat_|xox[abpr]-|[sr]k_live_)[A-Za-z0-9_-]{20,}",
        hints=("_", "xox"),
    ),
    Detector(
        "private_key",
        SECRET,
        f"-----BEGIN {_PRIVATE_KEY_LABEL_PATTERN}-----(?:[^-]++|-(?!----))++-----END {_PRIVATE_KEY_LABEL_PATTERN}-----",
        hints=("PRIVATE KEY",),
    ),
    Detector(
        "url_password",
        SECRET,
        r"(?<=://)[^\s:/@]++:([^\s/@]++)(?=@)",
        value_group=1,
        hints=("://",),
    ),
    _key_value_detector(
        "weak_password",
        SECRET,
        rf"""(?:{_SECRET_NAME_PATTERN})(?!["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]{{12}})|(?<![a-z])p(?:wd|ass)""",
        r"""[^\s"',;\[<${][^\s"',;]*+""",
        min_length=4,
        is_weak=True,
    ),
    Detector(
        "bare_key",
        SECRET,
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{32})(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])[A-Za-z0-9+/]++={0,2}",
        min_length=32,
        is_weak=True,
    ),
    _key_value_detector(
        "account",
        IDENTIFIER,
        r"user(?:_?name|_?id)?|login|(?:client|key|app|account)_?s?id",
        "[A-Za-z0-9_.@-]+",
        min_length=2,
        is_weak=True,
    ),
    _key_value_detector(
        "host",
        ENDPOINT,
        r"host(?:name)?|server|endpoint",
        r"[a-z0-9.-]++(?!://)(?::\d++)?",
        is_weak=True,
    ),
    Detector(
        "url",
        ENDPOINT,
        r"\b[a-z][a-z0-9+]{1,15}://(?:[^\s/@]++@)?([A-Za-z0-9.-]++(?::\d++)?)",
        value_group=1,
        is_weak=True,
        hints=("://",),
    ),
)

_SCOPE_BREAK = Detector(
    "scope_break", None, r"\n(?=[ \t\r]*+(?:\n|---|\[[^\]\n]{1,80}\][ \t\r]*+\n))"
)


def scan_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, reach: int = 300
) -> DataFrame:
    """Add `findings`: the reported parts of every whole text, by start and then in the detectors' order.

    Each has `start`, `value_start` and `end` (code points from 0, the end excluded), `kind`, `role` and
    `linked_to`, the roles of the complementary parts at most `reach` characters away in its scope.
    A secret complements an identifier or an endpoint, and they complement it; values that overlap do
    not. Findings of different kinds may overlap. The secrets themselves are not copied out.

    Null and empty texts have no findings. Repeated rows and null ids are scanned like any other.
    """
    rows = stash_columns(docs, "doc_id", "text").withColumn("key", document_key())
    finding = F.struct(
        "start", "value_start", "end", "kind", "role", "linked_to"
    ).alias("finding")
    in_order = F.sort_array(F.collect_list(F.struct("start", "detector", finding)))[
        "finding"
    ]
    found = (
        _find_reported_parts(rows, detectors, reach)
        .groupBy("key")
        .agg(in_order.alias("findings"))
    )
    scanned = rows.join(found, "key", "left").withColumn(
        "findings", F.coalesce("findings", F.array())
    )
    return restore_columns(scanned, docs, "findings")


def redact_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = 300,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace the value of each finding of `scan_secrets` by `mask`; values that overlap or touch share one.

    Every row stays, with its own columns. A text without findings, null included, is left as it is.
    """
    rows = stash_columns(docs, "doc_id", "text").withColumn("key", document_key())
    earlier = (
        Window.partitionBy("key")
        .orderBy("first_byte")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    values = _find_reported_parts(rows, detectors, reach).withColumn(
        "masked_to", F.max("stop_byte").over(earlier)
    )
    opens_mask = F.col("masked_to").isNull() | (
        F.col("first_byte") > F.col("masked_to")
    )
    gap = F.struct(
        F.zeroifnull("masked_to").alias("first"), F.col("first_byte").alias("stop")
    )
    gaps = F.sort_array(F.collect_list(F.when(opens_mask, gap))).alias("gaps")
    plans = materialize(
        values.groupBy("key").agg(gaps, F.max("stop_byte").alias("rest"))
    )

    def masked(data: Column) -> Column:
        # Bytes can be cut at any offset at once, where characters are counted from the start each time.
        def between(first: Column, stop: Column) -> Column:
            return F.substring(
                data, (first + 1).cast("int"), (stop - first).cast("int")
            ).cast("string")

        kept = F.transform("gaps", lambda gap: between(gap["first"], gap["stop"]))
        return F.concat_ws(mask, kept, between(F.col("rest"), F.length(data)))

    redacted = F.when(F.col("gaps").isNull(), F.col("text")).otherwise(
        bind_value(text_or_empty().cast("binary"), masked)
    )
    suspects, clean = split_by_key(rows, plans)
    edited = suspects.join(plans, "key", "left").withColumn(
        "redacted", evaluate_once(redacted)
    )
    return restore_columns(clean, docs).union(
        restore_columns_with_text(edited, docs, "redacted")
    )


def _find_reported_parts(
    rows: DataFrame, detectors: Sequence[Detector], reach: int
) -> DataFrame:
    if reach < 1:
        raise ValueError("the reach must be positive")
    parts = materialize(
        _find_candidate_parts(
            rows.select("key", text_or_empty().alias("text")), detectors
        )
    )
    linked = parts.join(
        _link_nearby_parts(parts, reach), ["key", "detector", "start"], "left"
    )
    reported = linked.filter(~F.col("is_weak") | F.col("linked_to").isNotNull())
    return reported.withColumn("linked_to", F.coalesce("linked_to", F.array()))


def _find_candidate_parts(texts: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Every match, with its scope and its offsets, which are running sums over the matches before it."""
    matches = bind_value(
        F.concat(
            *[
                _match_lengths(detector, number)
                for number, detector in enumerate(detectors)
            ]
        ),
        lambda found: F.when(
            F.size(found) > 0, F.concat(found, _match_lengths(_SCOPE_BREAK, -1))
        ),
    )
    so_far = Window.partitionBy("key", "detector").orderBy("number")
    in_text = Window.partitionBy("key").orderBy("start")
    return (
        texts.select(F.inline(F.array(F.struct("key", matches.alias("matches")))))
        .select("key", F.inline("matches"))
        .distinct()
        .repartition("key")
        .withColumns(
            {
                "end": F.sum("step").over(so_far),
                "stop_byte": F.sum("step_bytes").over(so_far),
            }
        )
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("scope", F.count_if(F.col("role").isNull()).over(in_text))
        .filter(F.col("role").isNotNull() & F.col("passes"))
        .select(
            *[
                "key",
                "scope",
                "detector",
                "kind",
                "role",
                "is_weak",
                "start",
                "end",
                "stop_byte",
            ],
            (F.col("end") - F.col("value_length")).alias("value_start"),
            (F.col("stop_byte") - F.col("value_bytes")).alias("first_byte"),
        )
    )


def _match_lengths(detector: Detector, number: int) -> Column:
    """The sizes of a detector's matches. A `step` leads from the end of one match to the end of the next."""
    text = F.col("text")
    pattern = F.lit(detector.pattern)

    def measure(piece: Column, at: Column) -> Column:
        return F.struct(
            F.lit(number).alias("detector"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.role).cast("string").alias("role"),
            F.lit(detector.is_weak).alias("is_weak"),
            at.alias("number"),
            (F.length(piece["value"]) >= detector.min_length).alias("passes"),
            (F.length(piece["gap"]) + F.length(piece["match"])).alias("step"),
            (F.octet_length(piece["gap"]) + F.octet_length(piece["match"])).alias(
                "step_bytes"
            ),
            F.length(piece["match"]).alias("length"),
            F.length(piece["value"]).alias("value_length"),
            F.octet_length(piece["value"]).alias("value_bytes"),
        )

    pieces = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, detector.value_group).alias("value"),
    )
    occurs = reduce(or_, map(text.contains, detector.hints)) & text.rlike(
        detector.pattern
    )
    measured = F.transform(
        F.filter(pieces, lambda piece: piece["match"].isNotNull()), measure
    )
    return F.when(occurs, measured).otherwise(F.array())


def _link_nearby_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Interval-join each part to the complementary parts within reach.

    Scopes are cut into cells of `reach` characters, and parts meet only in cells that they touch.
    A cell has room for few parts, however many the scope holds.
    """

    def by_cell(margin: int, name: str) -> DataFrame:
        cells = F.sequence(
            F.floor((F.col("start") - margin) / reach),
            F.floor((F.col("end") + margin) / reach),
        )
        part = F.struct("detector", "role", "start", "value_start", "end").alias(name)
        return parts.select("key", "scope", F.explode(cells).alias("cell"), part)

    complementary = (F.col("own.role") == SECRET) != (F.col("other.role") == SECRET)
    distance = F.greatest(
        F.col("other.start") - F.col("own.end"), F.col("own.start") - F.col("other.end")
    )
    overlap = (F.col("own.value_start") < F.col("other.end")) & (
        F.col("other.value_start") < F.col("own.end")
    )
    return (
        by_cell(reach, "own")
        .join(by_cell(0, "other"), ["key", "scope", "cell"])
        .filter(complementary & (distance <= reach) & ~overlap)
        .groupBy("key", "own.detector", "own.start")
        .agg(F.sort_array(F.collect_set("other.role")).alias("linked_to"))
    )
