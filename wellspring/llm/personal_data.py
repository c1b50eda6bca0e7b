"""Personal data in texts: e-mail and network addresses, payment card and phone numbers.

Generators propose spans: strict ones, whose matches count once they pass their checks, and wide ones
with high recall (``jane (at) example (dot) org``, numbers without a plus sign, other separators).
Boosted trees score what the wide ones find by its format and context, and a threshold for each kind,
calibrated on examples held out, selects what is added.

The trees learn from the corpus itself. Each span that passed its checks gives an example rewritten in
another usual form, and one spoilt so that it is no personal data any more; both keep their context.
What failed its checks in the texts gives further counterexamples.

All steps are DataFrame operations and Spark ML stages, so no Python runs on the executors.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.llm.batches import stored

KINDS = ["email", "ip", "card", "phone"]

# A match starts where a run of its first characters does, or right after the match before (\G). Without
# that, a long run without an end would be searched again from each of its characters.
_LOCAL, _WORD = r"[A-Za-z0-9._%+-]", r"[\p{L}\p{N}._%+-]"
STRICT = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE = {
    "email": rf"(?i)(?:\G|(?<!{_WORD})){_WORD}++(?:@| ?[(\[]at[)\]] ?| at | @ )[\p{{L}}\p{{N}}-]++(?:(?:\.| ?[(\[]dot[)\]] ?| dot )[\p{{L}}\p{{N}}-]++)++",
    "ip": r"(?i)(?<![0-9a-f:.])(?:[0-9]{1,3}(?:(?: ?[(\[](?:\.|dot)[)\]] ?| dot )[0-9]{1,3}){3}|(?:[0-9a-f]{1,4}:){1,7}(?::?[0-9a-f]{1,4}){1,7})(?![0-9a-f:])",
    "card": r"(?<![0-9])[0-9](?:[ ./_-]{0,3}[0-9]){12,18}+(?![0-9])",
    "phone": r"(?<![0-9+])\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}+(?![0-9])",
}
#: Stretches that hold all matches of both generators of numbers: these only search there.
_NUMBERS = r"[+(0-9][0-9\x20.()+/_-]{6,}+"

# Words that often stand before personal data of each kind, and before other numbers and names.
CONTEXT_WORDS = {
    "email": "mail|contact|write|reach|send",
    "ip": r"\bip|host|server|login|ping|client",
    "card": "card|visa|master|amex|credit|debit|pay",
    "phone": "phone|tel|call|fax|mobile|cell|dial|sms|whatsapp",
    "other": r"order|invoice|isbn|issn|\bid\b|token|key|hash|version|serial|date|total|price|page|meet|[$€£#=]",
}

_TEXT, _BEFORE, _AFTER = 80, 30, 12


class Detector(NamedTuple):
    """Boosted trees and the least probability at which each kind is selected."""

    trees: GBTClassificationModel | None
    thresholds: dict[str, float]


def _digits(c: Column) -> Column:
    return F.regexp_replace(c, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether a text of 12 to 19 digits has a right check digit."""
    places = F.split(F.reverse(digits), "(?<=.)(?=.)")
    value = lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0))
    total = F.aggregate(F.transform(places, value), F.lit(0), lambda a, x: a + x)
    return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(False)


def _small_parts(c: Column) -> Column:
    """Whether all numbers in a text are at most 255, whatever zeros they start with."""
    small = lambda p: F.regexp_replace(p, "^0+", "").rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")
    return F.forall(F.split(c, "[^0-9]+"), small)


def _checked(kind: Column, text: Column) -> Column:
    size = F.length(_digits(text))
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", _small_parts(text))
        .when(kind == "card", size.between(14, 19) & _passes_luhn(_digits(text)))
        .otherwise(size.between(10, 15))
    )


def _matches(df: DataFrame, of: list[str], patterns: dict[str, tuple[str, Column]], empty: bool = False) -> DataFrame:
    """All matches in ``text``, a row each, with the columns ``of``, which identify a row of ``df``.

    ``patterns`` has a regular expression under each name, and when a text can match it at all. Adds
    ``name``, ``start`` and ``end`` in code points, ``text``, and the text ``before`` and ``after`` up to
    the next match. With ``empty``, each row of ``df`` also gives one row without a match.
    """
    # Matches and the texts between them, in turn, make up the text: running sums of lengths give places.
    arrays = {f"{name} {k}": F.when(can, f) for name, (p, can) in patterns.items() for k, f in (("found", F.regexp_extract_all("text", F.lit(p), 0)), ("between", F.split("text", p, -1)))}

    def spans(name: str) -> Column:
        between = F.col(f"{name} between")
        span = lambda text, i: F.struct(
            F.lit(name).alias("name"),
            i.alias("place"),
            text.alias("text"),
            F.length(between[i]).alias("gap"),
            F.right(between[i], F.lit(_BEFORE)).alias("before"),
            F.left(between[i + 1], F.lit(_AFTER)).alias("after"),
        )
        return F.coalesce(F.transform(f"{name} found", span), F.array())

    none = F.expr("array(named_struct('name', string(NULL), 'place', int(NULL), 'text', string(NULL), 'gap', int(NULL), 'before', string(NULL), 'after', string(NULL)))")
    every = F.concat(*([none] if empty else []), *[spans(name) for name in patterns])
    rows = df.select(*of, *[c.alias(name) for name, c in arrays.items()]).select(*of, F.explode(every).alias("span")).select(*of, "span.*")
    so_far = Window.partitionBy(*of, "name").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    ended = rows.repartition("key").withColumn("end", F.sum(F.col("gap") + F.length("text")).over(so_far))
    return ended.select(*of, "name", (F.col("end") - F.length("text")).alias("start"), "end", "text", "before", "after")


def propose_spans(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """All spans that the generators propose, and one row without a span for each document.

    Columns: ``key`` and ``row`` (one document), the id, ``kind``, ``strict`` (from a strict generator),
    ``sure`` (strict and past its checks), ``start`` and ``end`` in code points, and for the trees
    ``text``, ``before`` and ``after``, cut to a few dozen characters.
    """
    texts = docs.select(
        F.xxhash64(F.col(id_column), F.col("text")).alias("key"), F.monotonically_increasing_id().alias("row"), F.col(id_column), "text"
    )
    has = lambda *parts: F.greatest(*[F.contains("text", F.lit(p)) for p in parts], F.lit(False))
    spelt = has("(at)", "[at]", "(AT)", "[AT]") | has(" at ", " AT ") & has(" dot ", " DOT ")
    first = {
        "strict email": (STRICT["email"], has("@")),
        "wide email": (WIDE["email"], has("@") | spelt),
        "wide ip": (WIDE["ip"], has("[.]", "(.)", "dot", "DOT") | has(":") & F.col("text").rlike("(?i)[0-9a-f]:[0-9a-f:]")),
        "numbers": (_NUMBERS, F.lit(True)),
    }
    found = stored(_matches(texts, ["key", "row", id_column], first, empty=True), "personal_data_regions")
    outer = ["start", "end", "before", "after"]
    regions = found.where("name = 'numbers'").select("key", "row", id_column, "text", *[F.col(c).alias(f"__{c}") for c in outer])
    within = {f"{name} {kind}": (p[kind], F.lit(True)) for name, p in (("strict", STRICT), ("wide", WIDE)) for kind in KINDS if f"{name} {kind}" not in first}
    inner = _matches(regions, ["key", "row", id_column, *[f"__{c}" for c in outer]], within).select(
        "key", "row", id_column, "name",
        (F.col("__start") + F.col("start")).alias("start"),
        (F.col("__start") + F.col("end")).alias("end"),
        "text",
        F.concat(F.when(F.length("before") == F.col("start"), F.col("__before")).otherwise(""), "before").alias("before"),
        F.concat("after", F.when(F.col("__start") + F.col("end") + F.length("after") == F.col("__end"), F.col("__after")).otherwise("")).alias("after"),
    )
    spans = found.where("name IS NULL OR name <> 'numbers'").unionByName(inner)
    kind, strict = F.substring_index("name", " ", -1), F.startswith("name", F.lit("strict"))
    return spans.select(
        "key", "row", id_column,
        kind.alias("kind"),
        strict.alias("strict"),
        (strict & _checked(kind, F.col("text"))).alias("sure"),
        "start", "end",
        F.left("text", F.lit(_TEXT)).alias("text"),
        F.right("before", F.lit(_BEFORE)).alias("before"),
        F.left("after", F.lit(_AFTER)).alias("after"),
    )


def _features() -> dict[str, Column]:
    """Format and context of a proposed span."""
    kind, text, before, after = (F.col(c) for c in ("kind", "text", "before", "after"))
    digits, groups = _digits(text), F.filter(F.split(text, "[^0-9]+"), lambda g: g != "")
    plain = {
        **{f"is_{k}": kind == k for k in KINDS},
        "size": F.length(text),
        "digits": F.length(digits),
        "groups": F.size(groups),
        "first_group": F.length(F.try_element_at(groups, F.lit(1))),
        "last_group": F.length(F.try_element_at(groups, F.lit(-1))),
        "separators": F.size(F.array_distinct(F.split(F.regexp_replace(text, r"[\p{L}\p{N}]+", ""), "(?<=.)(?=.)"))),
        "luhn": _passes_luhn(digits),
        "small_parts": (F.size(groups) == 4) & _small_parts(text),
        "colons": text.contains(":"),
        "bracket": text.rlike(r"[(\[]"),
        "at_sign": text.contains("@"),
        "spelt_dot": text.rlike(r"(?i)[ (\[]dot[ )\]]"),
        "ends_in_letters": text.rlike(r"[.\])\s]\p{L}{2,}$"),
        "file_name": text.rlike(r"(?i)\.(png|jpe?g|gif|svg|webp|css|js)$"),
        "date": text.rlike(r"(?<![0-9])((19|20)[0-9]{2}[-./ ][01]?[0-9][-./ ][0-3]?[0-9]|[0-3]?[0-9][-./ ][0-3]?[0-9][-./ ](19|20)[0-9]{2})(?![0-9])"),
        "joined_before": before.rlike(r"[\p{L}\p{N}_/=.-]$"),
        "joined_after": after.rlike(r"^[\p{L}\p{N}_/=-]"),
        **{f"near_{name}": before.rlike(f"(?i){words}") for name, words in CONTEXT_WORDS.items()},
    }
    # How many digits a name has says nothing about an e-mail address.
    of_numbers = {"size", "digits", "groups", "first_group", "last_group", "separators", "small_parts", "luhn"}
    used = {name: F.when(kind != "email", c) if name in of_numbers else c for name, c in plain.items()}
    return {f"f_{name}": F.coalesce(c.cast("double"), F.lit(0.0)) for name, c in used.items()}


def _vectors(spans: DataFrame) -> DataFrame:
    features = _features()
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(spans.withColumns(features)).drop(*features)


def _pick(turn: Column, *choices: Column) -> Column:
    return F.element_at(F.array(*choices), (F.pmod(turn, F.lit(len(choices))) + 1).cast("int"))


def _rewritten(turn: Column) -> Column:
    """``text`` in another usual form of its kind."""
    text, swap = F.col("text"), F.regexp_replace
    at = lambda a, dot: F.replace(F.replace(text, F.lit("."), F.lit(dot)), F.lit("@"), F.lit(a))
    local = F.trim(swap(text, r"^\+(1|[0-9]{2}(?=[^0-9]))?", ""))
    fours = lambda by: F.concat_ws(by, F.regexp_extract_all(_digits(text), F.lit("[0-9]{1,4}"), 0))
    dotted = lambda by: F.array_join(F.split(text, r"\."), by)
    sixth = F.concat(F.lit("2001:db8::"), F.array_join(F.transform(F.split(text, r"\."), lambda p: F.lower(F.hex(p.cast("int")))), ":"))
    return (
        F.when(F.col("kind") == "email", _pick(turn, at(" at ", " dot "), at(" (at) ", " (dot) "), at("[at]", "[dot]"), at(" @ ", "."), at("(at)", ".")))
        .when(F.col("kind") == "ip", _pick(turn, dotted("[.]"), dotted("(.)"), dotted(" dot "), dotted("[dot]"), sixth))
        .when(F.col("kind") == "card", _pick(turn, fours("."), fours("/"), fours("  "), fours("_"), fours(" - ")))
        .otherwise(_pick(turn, local, swap(local, "[() ]+", "-"), swap(swap(local, "[()]", ""), "[ -]+", "."), swap(text, r"^\+", "00"), swap(swap(local, r"[()]", ""), "-", " ")))
    )


def _spoilt(turn: Column) -> Column:
    """Something like the rewritten ``text`` that is no personal data."""
    text, swap, digits = F.col("text"), F.regexp_replace, _digits(F.col("text"))
    good = _rewritten(turn)
    wrong = F.concat(F.expr("left(text, length(text) - 1)"), F.pmod(F.right("text", F.lit(1)).cast("int") + 1 + F.pmod(turn, F.lit(8)), F.lit(10)).cast("string"))
    day = F.concat(F.lit("20"), F.substr(digits, F.lit(5), F.lit(2)), F.lit("-0"), F.substr(digits, F.lit(7), F.lit(1)), F.lit("-1"), F.substr(digits, F.lit(8), F.lit(1)))
    domain = F.substring_index(text, "@", -1)
    return (
        F.when(F.col("kind") == "email", _pick(turn, F.concat(F.lit("meet at "), domain), F.concat(F.substring_index(text, "@", 1), F.lit("@2x.png")), F.concat(F.lit("a @ 3.5")), F.concat(F.lit("look at "), domain)))
        .when(F.col("kind") == "ip", _pick(turn, swap(good, "^[0-9]{1,3}", "640"), F.concat(F.substr(digits, F.lit(1), F.lit(2)), F.lit(":15:30")), F.lit("12:30:45"), swap(good, "[0-9]{1,3}$", "999")))
        .when(F.col("kind") == "card", _pick(turn, wrong, F.concat_ws(" - ", F.regexp_extract_all(wrong, F.lit("[0-9]{1,4}"), 0)), F.concat_ws(".", F.regexp_extract_all(wrong, F.lit("[0-9]{1,4}"), 0))))
        .otherwise(_pick(turn, digits, day, F.substr(digits, F.lit(2), F.lit(8)), F.concat(day, F.lit(" 10")), F.concat_ws(".", F.substr(digits, F.lit(2), F.lit(6)), F.substr(digits, F.lit(8))), F.concat_ws("-", F.substr(digits, F.lit(2), F.lit(1)), F.substr(digits, F.lit(3), F.lit(7)), F.right(digits, F.lit(1)))))
    )


def labelled_examples(spans: DataFrame) -> DataFrame:
    """Examples with ``label`` 1 or 0, from every strict span, sure or failed."""
    turn = F.xxhash64("text", "before", "after")
    strict = spans.where("strict AND (sure OR length(text) >= 12)")
    columns = ["kind", "before", "after", turn.alias("turn")]
    mixed = F.xxhash64(turn, F.lit(1))
    good = strict.where("sure").select(*columns, _rewritten(mixed).alias("text"), F.lit(1.0).alias("label"))
    bad = strict.where("sure").select(*columns, _spoilt(mixed).alias("text"), F.lit(0.0).alias("label"))
    failed = strict.where("NOT sure").select(*columns, "text", F.lit(0.0).alias("label"))
    return good.unionByName(bad).unionByName(failed).where("text IS NOT NULL")


def _probabilities(trees: GBTClassificationModel, spans: DataFrame) -> DataFrame:
    scored = PipelineModel([trees]).transform(_vectors(spans))
    return scored.withColumn("p", vector_to_array("probability")[1]).select(*spans.columns, "p")


def fit_detector(spans: DataFrame, precision: float = 0.98, rounds: int = 15, depth: int = 4) -> Detector:
    """Learn from all spans of :func:`propose_spans` which wide ones to select.

    A kind's threshold is the least probability at which, in the fifth of the examples held out, at
    least ``precision`` of what is selected is personal data. Kinds without sure spans are never selected.
    """
    examples = stored(labelled_examples(spans), "personal_data_examples")
    held_out = F.pmod("turn", F.lit(5)) == 0
    training = examples.where(~held_out)
    if training.select("label").distinct().count() < 2:
        return Detector(None, {})
    trees = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=1).fit(_vectors(training))
    bins = _probabilities(trees, examples.where(held_out)).groupBy("kind", F.floor(F.col("p") * 100).alias("bin"))
    counts = bins.agg(F.sum("label").alias("good"), F.count("label").alias("n")).orderBy(F.desc("bin")).collect()
    thresholds: dict[str, float] = {}
    for kind in KINDS:
        good = n = 0
        for row in (r for r in counts if r["kind"] == kind and r["bin"] >= 50):
            good, n = good + row["good"], n + row["n"]
            if good >= precision * n:
                thresholds[kind] = row["bin"] / 100
    return Detector(trees, thresholds)


def select_spans(spans: DataFrame, detector: Detector) -> DataFrame:
    """The sure spans and the selected wide ones; rows without a span stay. Adds ``p``, the probability.

    A wide span goes if it overlaps a sure one, except for an e-mail address that holds a shorter one,
    or if another selected span holds all of its text; of equal ones the likeliest stays.
    """
    sure = spans.where("sure OR kind IS NULL").withColumn("p", F.lit(1.0))
    if detector.trees is None or not detector.thresholds:
        return sure
    least = F.coalesce(*[F.when(F.col("kind") == k, F.lit(t)) for k, t in detector.thresholds.items()], F.lit(2.0))
    wide = _probabilities(detector.trees, spans.where("NOT strict")).where(F.col("p") >= least)
    document = Window.partitionBy("key", "row")
    before = document.orderBy("start", F.desc("end"), F.desc("sure"), F.desc("p"), "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = document.orderBy(F.desc("start"), "end", "sure", "p", F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    placed = sure.unionByName(wide).repartition("key").withColumns({
        "__any_end": F.coalesce(F.max("end").over(before), F.lit(0)),
        "__sure_end": F.coalesce(F.max(F.when(F.col("sure"), F.col("end"))).over(before), F.lit(0)),
        "__sure_start": F.min(F.when(F.col("sure"), F.col("start"))).over(after),
    })
    apart = "__any_end < end AND __sure_end <= start AND (kind = 'email' OR __sure_start IS NULL OR __sure_start >= end)"
    return placed.where(f"sure OR kind IS NULL OR {apart}").drop("__any_end", "__sure_end", "__sure_start")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", **training) -> DataFrame:
    """One row per document: the id and ``spans``, an array of kind, start, end, sure and probability.

    Start and end count code points, the end exclusive. Spans are in order of start, then of kind as in
    ``KINDS``. A text that is NULL or empty has none. Every row is a document of its own, also if its
    id is NULL or repeats. ``training`` is passed to :func:`fit_detector`.
    """
    spans = stored(propose_spans(docs, id_column), "personal_data_spans")
    chosen = select_spans(spans, fit_detector(spans, **training))
    rank = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), "end", "kind", "sure", "p")
    grouped = chosen.groupBy("key", "row").agg(
        F.first(id_column).alias(id_column), F.array_sort(F.collect_list(F.when(F.col("kind").isNotNull(), span))).alias("spans")
    )
    return grouped.select(id_column, F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["sure"].alias("sure"), s["p"].alias("p"))).alias("spans"))
