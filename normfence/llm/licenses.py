"""License mentions in texts, found by ordered signature rules behind a keyword filter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normfence.llm.decontamination import benchmark_words
from normfence.llm.license_rules import Rule, license_rules

_REACH = 40  # words that a pattern may span, its keyword included
_PHRASE_CONFIDENCE = 0.8


def _by_keyword(rules: Sequence[Rule]) -> Column:
    """A constant map from keyword to its rules."""
    groups: dict[str, list[Rule]] = {}
    for rule in rules:
        groups.setdefault(rule.keyword, []).append(rule)
    entry = lambda r: F.struct(
        F.lit(r.rank).alias("rank"), F.lit(f"^{r.pattern}(?= |$)").alias("pattern"), F.lit(r.label).alias("label"),
        F.lit(r.confidence).alias("confidence"),
    )
    return F.create_map(*[x for word, group in groups.items() for x in (F.lit(word), F.array(*map(entry, group)))])


def _outdone(a: Column, b: Column) -> Column:
    """Whether ``b`` overlaps ``a`` with a higher priority, or contains it with the same one."""
    overlap = (a["start"] < b["end"]) & (b["start"] < a["end"])
    inside = (a["start"] >= b["start"]) & (a["end"] <= b["end"]) & (a["end"] - a["start"] < b["end"] - b["start"])
    return (overlap & (b["rank"] < a["rank"])) | (inside & (b["rank"] == a["rank"]))


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = (),
    rules: Sequence[Rule] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Licenses that each document names or quotes.

    Words are runs of letters, digits and non-ASCII characters with A-Z lower-cased. A rule is tried
    only where its keyword stands, on the 40 words from there, and of the rules that match at one place
    the one of the highest priority stays, then the longest. Where detections overlap, only the higher
    priority stays. Among equals, one that lies inside a longer one goes, and others both stay.

    ``phrases`` are pairs of plain words and a label that are reported wherever the words stand in a row,
    whatever the rules say.

    Returns one row per input row: ``id``, ``n_words``, ``phrases`` (``start`` and ``label``, by start),
    ``detections`` (``start``, ``end``, ``label``, ``rank``, ``confidence``, by start; words count from 0,
    the end is exclusive) and ``confidence`` (of the surest find, else 0). Null and empty texts have no
    words and no finds; repeated rows get equal results; other columns are ignored.
    """
    rules = license_rules() if rules is None else rules
    keywords = sorted({r.keyword for r in rules} | {p.split(" ")[0] for p, _ in phrases})
    signatures = _by_keyword(rules)
    names = F.array(*[F.struct(F.lit(p.split(" ")).alias("words"), F.lit(label).alias("label")) for p, label in phrases])
    empty = lambda kind: F.array().cast(kind)

    words = docs.select(F.col(id_column).alias("id"), benchmark_words(F.col(text_column)).alias("words"))
    known = F.lit(keywords)
    placed = words.select(
        "*",
        F.when(
            F.arrays_overlap("words", known),
            F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.array_contains(known, F.get("words", i))),
        ).otherwise(empty("array<int>")).alias("places"),
    )

    def matches(i: Column) -> Column:
        text = F.array_join(F.slice("words", i + 1, F.lit(_REACH)), " ")
        found = F.transform(
            F.try_element_at(signatures, F.get("words", i)),
            lambda r: F.struct(
                r["rank"].alias("rank"),
                (-F.size(F.split(F.regexp_substr(text, r["pattern"]), " "))).alias("shorter"),
                r["label"].alias("label"),
                r["confidence"].alias("confidence"),
            ),
        )
        best = F.array_min(F.filter(found, lambda m: m["shorter"] < 0))
        return F.struct(
            i.alias("start"), (i - best["shorter"]).alias("end"), best["label"].alias("label"), best["rank"].alias("rank"),
            best["confidence"].alias("confidence"),
        )

    def named(i: Column) -> Column:
        fitting = F.filter(names, lambda p: F.slice("words", i + 1, F.size(p["words"])) == p["words"])
        return F.transform(fitting, lambda p: F.struct(i.alias("start"), p["label"].alias("label")))

    found = placed.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        (F.flatten(F.transform("places", named)) if phrases else empty("array<struct<start:int,label:string>>")).alias("phrases"),
        F.filter(F.transform("places", matches), lambda m: m["end"].isNotNull()).alias("found"),
    )
    near = lambda k: F.slice("found", F.greatest(F.lit(1), k + 2 - _REACH), F.lit(2 * _REACH - 1))
    kept = F.filter("found", lambda m, k: ~F.exists(near(k), lambda other: _outdone(m, other)))
    settled = found.select("id", "n_words", "phrases", kept.alias("detections"))
    surest = F.greatest(
        F.coalesce(F.array_max(F.transform("detections", lambda m: m["confidence"])), F.lit(0.0)),
        F.when(F.size("phrases") > 0, F.lit(_PHRASE_CONFIDENCE)).otherwise(F.lit(0.0)),
    )
    return settled.select("*", surest.alias("confidence"))
